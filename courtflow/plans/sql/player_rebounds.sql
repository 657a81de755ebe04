-- uses: annotate_plays, worded_plays
SELECT actor AS team, if(offensive_rebound = 1, offensive_rebound_player, defensive_rebound_player) AS player,
    sum(offensive_rebound)::BIGINT AS offensive, sum(defensive_rebound)::BIGINT AS defensive,
    offensive + defensive AS total, count(DISTINCT game_id) AS games,
    (rank() OVER (PARTITION BY actor ORDER BY total DESC))::INT AS team_rank
FROM annotate_plays JOIN worded_plays USING (game_id, play_id)
WHERE player NOT IN ('', lower(actor))
GROUP BY actor, player
