-- uses: outcome_events
SELECT outcome, count(*) AS events, avg(elapsed) AS mean_seconds, stddev_samp(elapsed) AS stddev_seconds,
    quantile_cont(elapsed, 0.1) AS p10, quantile_cont(elapsed, 0.5) AS p50, quantile_cont(elapsed, 0.9) AS p90
FROM outcome_events
WHERE elapsed IS NOT NULL
GROUP BY outcome
