-- uses: final_scores, current_plays
WITH crews AS (
    SELECT DISTINCT game_id, trim(unnest(string_split(referees, '/')), ' ') AS referee FROM final_scores
)
SELECT referee, count(DISTINCT game_id) AS games, count(*) FILTER (foul) AS fouls,
    fouls / games AS fouls_per_game,
    count(*) FILTER (foul AND action_team = 'home') / nullif(fouls, 0) AS home_foul_share
FROM crews JOIN current_plays USING (game_id)
WHERE referee <> ''
GROUP BY referee
