-- uses: master_game_ids, completed_games
SELECT game_id FROM master_game_ids EXCEPT SELECT game_id FROM completed_games
