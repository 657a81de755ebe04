WITH pulls AS (
    SELECT game_id, pulled_at,
        epoch_us(pulled_at) - lag(epoch_us(pulled_at)) OVER (PARTITION BY game_id ORDER BY pulled_at) AS pause
    FROM plays
    GROUP BY game_id, pulled_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800000000) OVER (PARTITION BY game_id ORDER BY pulled_at) AS burst FROM pulls
)
SELECT game_id, min(pulled_at) AS first_pull, max(pulled_at) AS last_pull, count(*) AS pulls
FROM numbered
GROUP BY game_id, burst
HAVING count(*) >= 2
