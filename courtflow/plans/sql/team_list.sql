-- uses: possessions
SELECT team,
    count(DISTINCT game_id) FILTER (team = home) AS home_games,
    count(DISTINCT game_id) FILTER (team = away) AS away_games
FROM (SELECT game_id, home, away, unnest([home, away]) AS team FROM possessions)
GROUP BY team
