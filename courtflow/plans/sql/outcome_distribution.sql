-- uses: outcome_events
WITH candidates AS (
    SELECT team, outcome AS happened, unnest([
        'two_made', 'two_missed', 'paint_made', 'paint_missed', 'three_made', 'three_missed',
        'turnover', 'timeout', 'clock_reset'
    ]) AS candidate
    FROM outcome_events
    WHERE team IS NOT NULL
),
counts AS (
    SELECT team, candidate AS outcome, count(*) FILTER (happened = candidate) AS events, count(*) AS team_events
    FROM candidates
    GROUP BY ALL
)
SELECT team, outcome, events, events / team_events AS share,
    sum(events) OVER league / sum(team_events) OVER league AS league_share
FROM counts
WINDOW league AS (PARTITION BY outcome)
