-- uses: home_score_sample
SELECT bin::INT AS bin, low + bin * spread / 10 AS bin_start, low + (bin + 1) * spread / 10 AS bin_end,
    count(*) FILTER (spread = 0 OR least((10 * (score - low))::BIGINT // greatest(spread, 1)::BIGINT, 9) = bin) AS games
FROM (SELECT *, unnest(range(if(spread = 0, 1, 10))) AS bin FROM home_score_sample)
GROUP BY bin, low, spread
