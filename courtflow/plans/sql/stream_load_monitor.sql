SELECT to_timestamp(floor(epoch(pulled_at) / 3600) * 3600) AS window_start,
    count(*) AS stored_rows,
    count(DISTINCT (game_id, pulled_at, play_id)) AS distinct_rows,
    count(DISTINCT (game_id, pulled_at)) AS pulls,
    count(DISTINCT game_id) AS games,
    count(DISTINCT (game_id, pulled_at, play_id)) FILTER (description IS NULL) AS null_text_rows
FROM plays
GROUP BY window_start
