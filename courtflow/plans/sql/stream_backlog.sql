-- uses: unloaded_games, listed_ids
SELECT game_id, min(fetched_at) AS first_seen_at
FROM unloaded_games JOIN listed_ids USING (game_id)
WHERE scanned
GROUP BY game_id
