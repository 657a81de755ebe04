-- uses: final_scores
SELECT team,
    count(*) FILTER (edge > 0) AS covers, count(*) FILTER (edge < 0) AS fails, count(*) FILTER (edge = 0) AS pushes,
    avg(edge) AS mean_edge,
    count(*) FILTER (excess > 0) AS overs, count(*) FILTER (excess < 0) AS unders
FROM (
    SELECT unnest([home, away]) AS team, unnest([1, -1]) * (home_margin - home_favored_by) AS edge,
        home_score + away_score - total_line AS excess
    FROM final_scores
)
GROUP BY team
