-- uses: team_game_stats
SELECT game.game_id, game.team, game.opponent, game.date,
    count(*) FILTER (earlier.date >= game.date - 30) AS recent_games,
    sum(earlier.points) FILTER (earlier.date >= game.date - 30)
        / sum(earlier.possessions) FILTER (earlier.date >= game.date - 30) AS recent_points_per_possession,
    sum(earlier.seconds) FILTER (earlier.date >= game.date - 30)
        / sum(earlier.possessions) FILTER (earlier.date >= game.date - 30) AS recent_seconds_per_possession,
    (game.date - max(earlier.date))::INT AS rest_days
FROM team_game_stats game
LEFT JOIN team_game_stats earlier ON earlier.team = game.team AND earlier.date < game.date
GROUP BY game.game_id, game.team, game.opponent, game.date
