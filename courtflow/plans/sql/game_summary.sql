-- uses: possessions
SELECT game_id, date, home, away,
    sum(home_poss_score) AS home_poss_score, sum(away_poss_points) AS away_poss_points
FROM possessions
GROUP BY ALL
