-- uses: possessions_all
FROM (
    SELECT game_id, date, home, away,
        sum(home_poss_score) AS calc_home_score,
        count(*) FILTER (poss_team = home) AS calc_home_poss,
        max(home_score) AS actual_home_score,
        sum(away_poss_points) AS calc_away_score,
        count(*) FILTER (poss_team = away) AS calc_away_poss,
        max(away_score) AS actual_away_score
    FROM possessions_all
    GROUP BY ALL
)
WHERE calc_home_score <> actual_home_score
