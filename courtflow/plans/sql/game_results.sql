-- uses: current_plays
SELECT *, home_score - away_score AS home_margin, ifnull(home_score, 0) AS home_score_filled
FROM (
    SELECT game_id, date, home, away, max(home_score) AS home_score, max(away_score) AS away_score
    FROM current_plays
    GROUP BY ALL
)
