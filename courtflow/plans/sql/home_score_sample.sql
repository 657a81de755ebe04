-- Every known home score, with the statistics of them all.
-- uses: game_results
SELECT home_score AS score, count(*) OVER () AS size,
    min(home_score) OVER () AS low, max(home_score) OVER () - low AS spread,
    stddev_samp(home_score) OVER () * pow(size, -0.2) AS bandwidth
FROM game_results
WHERE home_score IS NOT NULL
