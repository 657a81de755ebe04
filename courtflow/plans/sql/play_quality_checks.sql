-- uses: current_plays
WITH checks AS (
    SELECT game_id, play_id,
        description IS NULL OR description = '' AS no_text,
        home_score + away_score IS NULL AS null_score,
        action_team NOT IN ('home', 'away') AS bad_side,
        home_score < lag(home_score) OVER by_id OR away_score < lag(away_score) OVER by_id AS score_fell,
        half = lag(half) OVER by_id AND secs_remaining > lag(secs_remaining) OVER by_id AS clock_rose,
        play_id - ifnull(lag(play_id) OVER by_id, 0) <> 1 AS id_gap,
        date <> lag(date) OVER by_id OR home <> lag(home) OVER by_id OR away <> lag(away) OVER by_id AS header_changed
    FROM current_plays
    WINDOW by_id AS (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, play_id, rule
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (game_id, play_id)) INTO NAME rule VALUE broken)
WHERE broken
