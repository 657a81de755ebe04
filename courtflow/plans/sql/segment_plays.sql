-- uses: worded_plays
WITH timed AS (
    SELECT game_id, play_id, date, description, secs_remaining,
        (row_number() OVER (PARTITION BY game_id ORDER BY secs_remaining DESC, play_id))::INT AS play_id2,
        if(play_id2 = 1, 2400, secs_remaining + play_length) AS play_start_time,
        play_start_time - secs_remaining AS play_length_2,
        actor AS possession_team
    FROM worded_plays
    WHERE NOT regexp_matches(words, 'block|steal|foul')
),
ends AS (
    SELECT *,
        lead(possession_team) OVER (PARTITION BY game_id ORDER BY play_id2) AS next_possession_team,
        (possession_team IS DISTINCT FROM next_possession_team)::INT AS end_of_possession
    FROM timed
    WHERE play_length_2 > 0
)
SELECT *, lead(end_of_possession) OVER (PARTITION BY game_id ORDER BY play_id2) AS possession_start FROM ends
