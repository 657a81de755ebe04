-- uses: outcome_events
WITH samples AS (
    SELECT outcome, count(elapsed) AS size, min(elapsed) AS low, max(elapsed) - low AS spread,
        stddev_samp(elapsed) * pow(greatest(size, 1), -0.2) AS bandwidth
    FROM outcome_events
    GROUP BY outcome
    HAVING spread > 0
),
kernels AS (
    SELECT outcome, point_no::INT AS point_no, low + point_no * spread / 999 AS x,
        events / size * exp(-pow((x - elapsed) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(1000)) AS point_no FROM samples)
    JOIN (SELECT outcome, elapsed, count(*) AS events FROM outcome_events GROUP BY ALL) USING (outcome)
)
SELECT outcome, point_no, x, if(sum(height) < 1e-12, 0, sum(height)) AS density
FROM kernels
GROUP BY outcome, point_no, x
