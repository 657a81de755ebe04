-- uses: current_plays
SELECT game_id, play_id,
    (row_number() OVER (ORDER BY secs_remaining + play_length DESC NULLS LAST, play_id))::INT AS row_no,
    half, secs_remaining + play_length AS play_start_time, secs_remaining,
    description, action_team, home_score, away_score
FROM current_plays
WHERE game_id = (SELECT min(game_id) FROM plays)
