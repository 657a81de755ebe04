WITH copies AS (
    SELECT game_id, pulled_at,
        row_number() OVER (PARTITION BY game_id, pulled_at, play_id) > 1 AS repeated,
        pulled_at = max(pulled_at) OVER (PARTITION BY game_id) AS latest
    FROM plays
)
SELECT game_id, count(*) AS stored_rows, count(DISTINCT pulled_at) AS pulls,
    min(pulled_at) AS first_pull, max(pulled_at) AS last_pull,
    count(*) FILTER (latest AND NOT repeated) AS current_rows,
    count(*) FILTER (NOT latest AND NOT repeated) AS stale_rows,
    count(*) FILTER (repeated) AS repeated_rows
FROM copies
GROUP BY game_id
