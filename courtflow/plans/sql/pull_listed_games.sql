-- uses: listed_lines
SELECT game_id,
    if(count(play_id) > 0, 'landed', 'failed') AS status,
    count(DISTINCT play_id) AS play_count,
    max(play_id) AS last_play_id,
    if(count(play_id) > 0, 'pbp_' || game_id || '.arrow', NULL) AS file_name
FROM (SELECT game_id FROM listed_lines WHERE file_name = 'game_ids_prod.csv' AND game_id IS NOT NULL)
LEFT JOIN feed_plays USING (game_id)
GROUP BY game_id
