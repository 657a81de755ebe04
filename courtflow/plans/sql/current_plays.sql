SELECT DISTINCT *
FROM plays
WHERE (game_id, pulled_at) IN (SELECT game_id, max(pulled_at) FROM plays GROUP BY game_id)
