-- uses: home_score_sample
SELECT bin::INT AS bin, low + bin * spread / 30 AS bin_start, low + (bin + 1) * spread / 30 AS bin_end,
    count(*) FILTER (least((30 * (score - low))::BIGINT // greatest(spread, 1)::BIGINT, 29) = bin)
        / nullif(size * spread / 30, 0) AS density
FROM (SELECT *, unnest(range(if(spread = 0, 1, 30))) AS bin FROM home_score_sample)
GROUP BY bin, low, spread, size
