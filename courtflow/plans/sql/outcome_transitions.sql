-- uses: outcome_events
SELECT earlier.outcome AS from_outcome, later.outcome AS to_outcome,
    ifnull(earlier.team = later.team, false) AS same_team,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.outcome) AS probability,
    avg(later.elapsed) AS mean_elapsed
FROM outcome_events earlier
JOIN outcome_events later
    ON later.game_id = earlier.game_id AND later.half = earlier.half AND later.event_no = earlier.event_no + 1
GROUP BY earlier.outcome, later.outcome, same_team
