-- uses: worded_plays
WITH marked AS (
    SELECT *,
        if(possession_before = possession_after, 0, 1) AS possession_change,
        contains(words, 'offensive rebound')::INT AS offensive_rebound,
        contains(words, 'defensive rebound')::INT AS defensive_rebound,
        regexp_replace(
            split_part(words, if(offensive_rebound = 1, 'offensive rebound', 'defensive rebound'), 1),
            '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'
        ) AS player
    FROM worded_plays
)
SELECT game_id, date, home, away, play_id, secs_remaining_absolute, possession_before, possession_after,
    possession_change, (sum(possession_change) OVER (PARTITION BY game_id ORDER BY play_id))::BIGINT AS possession_id,
    offensive_rebound, defensive_rebound,
    if(offensive_rebound = 1, player, '') AS offensive_rebound_player,
    if(defensive_rebound = 1, player, '') AS defensive_rebound_player
FROM marked
