-- uses: final_scores
SELECT arena, arena_location, count(*) AS games, avg((home_margin > 0)::INT) AS home_win_rate,
    avg(home_margin) AS mean_margin, avg(home_margin - home_favored_by) AS mean_over_line
FROM final_scores
GROUP BY arena, arena_location
