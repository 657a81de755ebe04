-- uses: point_split, play_scoring, worded_plays
SELECT game_id, play_id, seq,
    if(description IS NULL, 'no_text', if(contains(words, 'deadball'), 'deadball', 'no_side')) AS reason,
    home_points_play, away_points_play
FROM play_scoring
JOIN worded_plays USING (game_id, play_id)
ANTI JOIN point_split USING (game_id, play_id)
WHERE home_points_play <> 0 OR away_points_play <> 0
