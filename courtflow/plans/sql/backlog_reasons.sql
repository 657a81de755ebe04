-- uses: unloaded_games, master_game_ids, invalid_games, landed_games
SELECT game_id,
    CASE
        WHEN game_id IN (SELECT game_id FROM invalid_games) THEN 'invalid'
        WHEN game_id IN (SELECT game_id FROM plays) THEN 'unfinished'
        WHEN game_id IN (SELECT game_id FROM landed_games) THEN 'landed'
        ELSE 'never_pulled'
    END AS reason,
    (SELECT count(DISTINCT pulled_at) FROM plays WHERE plays.game_id = unloaded_games.game_id) AS pulls,
    (DATE '2024-03-07' - last_date)::INT AS days_waiting
FROM unloaded_games JOIN master_game_ids USING (game_id)
