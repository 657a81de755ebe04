-- uses: possessions, possession_plays, outcome_events, current_plays
WITH last_outcomes AS (
    SELECT game_id, source.date, home, away, possession_id, poss_team, arg_max(outcome, seq) AS outcome
    FROM possession_plays
    JOIN current_plays source USING (game_id, play_id)
    JOIN outcome_events USING (game_id, play_id)
    WHERE outcome NOT IN ('timeout', 'clock_reset')
    GROUP BY ALL
)
SELECT poss_team AS team, ifnull(outcome, if(free_throw_attempt > 0, 'free_throws', 'other')) AS ending,
    count(*) AS possessions, count(*) / sum(count(*)) OVER (PARTITION BY poss_team) AS share,
    avg(possession_points) AS mean_points, avg(play_length) AS mean_seconds
FROM possessions LEFT JOIN last_outcomes USING (game_id, date, home, away, possession_id, poss_team)
WHERE poss_team IS NOT NULL
GROUP BY poss_team, ending
