-- uses: possession_plays, play_events, invalid_games
WITH trips AS (
    SELECT game_id, possession_id, poss_team, min(seq) FILTER (offensive_rebound = 1) AS rebound_seq
    FROM possession_plays
    JOIN play_events USING (game_id, play_id)
    ANTI JOIN invalid_games USING (game_id)
    GROUP BY ALL
)
SELECT poss_team AS team,
    count(DISTINCT (game_id, possession_id)) AS possessions,
    count(DISTINCT (game_id, possession_id)) FILTER (rebound_seq IS NOT NULL) AS extended_possessions,
    sum(if(seq > rebound_seq, points, 0)) AS second_chance_points,
    second_chance_points / nullif(extended_possessions, 0) AS points_per_extended
FROM trips JOIN possession_plays USING (game_id, possession_id, poss_team)
GROUP BY poss_team
