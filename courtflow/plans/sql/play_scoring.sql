-- uses: worded_plays
WITH numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY game_id ORDER BY half, home_score + away_score NULLS LAST, play_id))::INT
            AS seq
    FROM worded_plays
),
by_side AS (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home_score, away_score]) AS shown FROM numbered
),
repaired AS (
    SELECT play.game_id, play.seq, play.side,
        CASE
            WHEN contains(play.words, 'end of') THEN earlier.shown
            WHEN play.seq = 1 AND play.action_team = play.side THEN play.text_points
            ELSE play.shown
        END AS score
    FROM by_side play
    LEFT JOIN by_side earlier
        ON earlier.game_id = play.game_id AND earlier.side = play.side AND earlier.seq = play.seq - 1
),
gains AS (
    SELECT play.*, play.score - ifnull(earlier.score, 0) AS gain
    FROM repaired play
    LEFT JOIN repaired earlier
        ON earlier.game_id = play.game_id AND earlier.side = play.side AND earlier.seq = play.seq - 1
)
SELECT game_id, play_id, seq, if(play_id = 1, 2400 - secs_remaining, play_length) AS play_length,
    hosts.score AS home_score, guests.score AS away_score,
    hosts.gain AS home_points_play, guests.gain AS away_points_play
FROM numbered
JOIN (FROM gains WHERE side = 'home') hosts USING (game_id, seq)
JOIN (FROM gains WHERE side = 'away') guests USING (game_id, seq)
