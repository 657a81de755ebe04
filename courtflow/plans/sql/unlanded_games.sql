-- uses: master_game_ids, landed_games
SELECT game_id, 'game_ids_2024-03-06.csv' AS snapshot_name, count(*) OVER () AS backlog_size
FROM master_game_ids ANTI JOIN landed_games USING (game_id)
