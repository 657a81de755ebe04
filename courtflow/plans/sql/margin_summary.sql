-- uses: game_results
SELECT count(DISTINCT game_id) AS games, count(*) AS result_rows, avg(home_margin) AS mean_margin,
    median(home_score) AS median_home_score, median(away_score) AS median_away_score,
    median_home_score - median_away_score AS median_difference
FROM game_results
