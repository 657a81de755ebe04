-- uses: current_plays
SELECT (row_number() OVER (ORDER BY game_id DESC, secs_remaining DESC, play_id))::INT AS row_no,
    game_id, date, home, away, play_id, secs_remaining, description, home_score, away_score
FROM current_plays
QUALIFY row_no <= 5
