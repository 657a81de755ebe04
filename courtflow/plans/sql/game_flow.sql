-- uses: play_scoring
WITH margins AS (
    SELECT game_id, home_score - away_score AS margin,
        lag(margin) OVER in_order AS margin_before,
        lag(nullif(margin, 0) IGNORE NULLS) OVER in_order AS lead_before
    FROM play_scoring
    WHERE margin IS NOT NULL
    WINDOW in_order AS (PARTITION BY game_id ORDER BY seq)
)
SELECT game_id,
    count(*) FILTER (sign(margin) = -sign(lead_before)) AS lead_changes,
    count(*) FILTER (margin = 0 AND margin_before <> 0) AS times_tied,
    greatest(0, max(margin)) AS biggest_home_lead,
    greatest(0, 0 - min(margin)) AS biggest_away_lead
FROM margins
GROUP BY game_id
