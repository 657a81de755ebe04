-- uses: play_scoring, worded_plays
WITH kept AS (
    SELECT game_id, play_id, seq, home_points_play, away_points_play,
        list_distinct([if(home_points_play <> 0, 'home', NULL), if(away_points_play <> 0, 'away', NULL)]) AS scorers
    FROM play_scoring JOIN worded_plays USING (game_id, play_id)
    WHERE if(
        description IS NULL,
        home_points_play + away_points_play > 0,
        NOT contains(words, 'deadball') AND (action_team IS NOT NULL OR secs_remaining = 0)
    )
)
SELECT game_id, play_id, side, seq,
    if(side = 'home', home_points_play, 0) AS home_points_play,
    if(side = 'away', away_points_play, 0) AS away_points_play
FROM (SELECT *, unnest(if(len(scorers) = 0, ['none'], scorers)) AS side FROM kept)
