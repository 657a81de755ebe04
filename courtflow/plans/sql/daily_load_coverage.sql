-- uses: master_game_ids, completed_games
WITH days AS (
    SELECT unnest(range(DATE '2023-10-01', DATE '2024-03-07', INTERVAL 1 DAY))::DATE AS game_date
),
counts AS (
    SELECT game_date,
        count(game_id) AS scheduled,
        count(*) FILTER (game_id IN (SELECT game_id FROM plays)) AS "stored",
        count(*) FILTER (game_id IN (SELECT game_id FROM completed_games)) AS completed
    FROM days LEFT JOIN master_game_ids ON last_date = game_date
    GROUP BY game_date
)
SELECT *, scheduled - completed AS missing, (sum(missing) OVER (ORDER BY game_date))::BIGINT AS missing_to_date
FROM counts
