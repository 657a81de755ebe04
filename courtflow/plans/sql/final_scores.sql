-- uses: current_plays
WITH finished AS (
    SELECT game_id, min(play_id) AS play_id, max(home_score) AS hosts, max(away_score) AS guests, max(half) AS halves
    FROM current_plays
    GROUP BY game_id
    HAVING bool_or(secs_remaining = 0)
)
SELECT game_id, date, home, away, hosts AS home_score, guests AS away_score, hosts - guests AS home_margin,
    greatest(halves - 2, 0) AS overtimes, home_favored_by, total_line, referees, arena, arena_location
FROM finished JOIN current_plays USING (game_id, play_id)
WHERE hosts IS NOT NULL AND guests IS NOT NULL AND home <> away
