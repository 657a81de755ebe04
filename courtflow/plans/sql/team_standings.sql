-- uses: final_scores
WITH results AS (
    SELECT game_id, date, unnest([home, away]) AS team,
        unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS allowed
    FROM final_scores
),
setbacks AS (
    SELECT *, count(*) FILTER (scored <= allowed) OVER (PARTITION BY team ORDER BY date, game_id) AS setbacks
    FROM results
),
streaks AS (
    SELECT *, count(*) FILTER (scored > allowed) OVER (PARTITION BY team, setbacks) AS streak FROM setbacks
)
SELECT team, count(*) AS games,
    count(*) FILTER (scored > allowed) AS wins,
    count(*) FILTER (scored < allowed) AS losses,
    count(*) FILTER (scored = allowed) AS "ties",
    sum(scored) AS points_for, sum(allowed) AS points_against, max(streak) AS longest_win_streak
FROM streaks
GROUP BY team
