-- uses: home_score_sample
WITH kernels AS (
    SELECT point_no::INT AS point_no, low + point_no * spread / 999 AS x,
        if(spread > 0, exp(-pow((x - score) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())), NULL) AS height
    FROM (SELECT *, unnest(range(if(spread = 0, 1, 1000))) AS point_no FROM home_score_sample)
)
SELECT point_no, x, if(avg(height) < 1e-12, 0, avg(height)) AS density FROM kernels GROUP BY point_no, x
