-- uses: worded_plays
SELECT *, ifnull(home_text_points = home_score AND away_text_points = away_score, false) AS agrees
FROM (
    SELECT game_id,
        sum(if(action_team = 'away', 0, text_points))::BIGINT AS home_text_points,
        sum(if(action_team = 'away', text_points, 0))::BIGINT AS away_text_points,
        max(home_score) AS home_score, max(away_score) AS away_score
    FROM worded_plays
    GROUP BY game_id
)
