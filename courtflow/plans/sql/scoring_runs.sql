-- uses: point_split
WITH scores AS (
    SELECT game_id, side, seq, home_points_play + away_points_play AS gained,
        row_number() OVER (PARTITION BY game_id ORDER BY seq, side = 'away')
            - row_number() OVER (PARTITION BY game_id, side ORDER BY seq) AS answers
    FROM point_split
    WHERE gained > 0
)
SELECT game_id, side, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS scoring_plays, sum(gained) AS points
FROM scores
GROUP BY game_id, side, answers
HAVING points >= 8
