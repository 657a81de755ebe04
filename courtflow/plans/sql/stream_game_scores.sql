-- uses: current_plays
SELECT game_id, pulled_at, home, away, count(*) OVER game AS play_count, half, secs_remaining,
    max(home_score) OVER game AS home_score, max(away_score) OVER game AS away_score,
    bool_or(secs_remaining = 0) OVER game AS finished
FROM current_plays
WINDOW game AS (PARTITION BY game_id)
QUALIFY play_id = max(play_id) OVER game
