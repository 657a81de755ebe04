-- uses: possessions_all
SELECT game_id, date, home, away, possession_id, poss_team,
    home_score, sum(home_poss_score) OVER so_far AS home_score_calc, home_score - home_score_calc AS home_gap,
    away_score, sum(away_poss_points) OVER so_far AS away_score_calc, away_score - away_score_calc AS away_gap
FROM possessions_all
WINDOW so_far AS (PARTITION BY game_id ORDER BY possession_id RANGE UNBOUNDED PRECEDING)
