-- uses: point_split, play_events, current_plays
WITH holders AS (
    SELECT game_id, play_id, side, seq, home, away, secs_remaining,
        home_points_play + away_points_play AS points,
        row_number() OVER in_order AS place,
        CASE side
            WHEN 'home' THEN home
            WHEN 'away' THEN away
            ELSE last_value(poss_team_obvious IGNORE NULLS) OVER (in_order ROWS 2 PRECEDING)
        END AS poss_team
    FROM point_split
    JOIN play_events USING (game_id, play_id)
    JOIN current_plays USING (game_id, play_id)
    WINDOW in_order AS (PARTITION BY game_id ORDER BY seq, side = 'away')
),
changes AS (
    SELECT play.game_id, play.play_id, play.side, play.seq, play.points, play.poss_team,
        if(play.poss_team = play.away, play.home, play.away) AS def_team,
        if(earlier.poss_team IS NULL OR earlier.poss_team <> play.poss_team, 1, 0) AS change_in_possession,
        if(play.seq = 1, 2400, earlier.secs_remaining) AS starting_secs
    FROM holders play
    LEFT JOIN holders earlier ON earlier.game_id = play.game_id AND earlier.place = play.place - 1
)
SELECT *, count(*) FILTER (change_in_possession = 1) OVER (PARTITION BY game_id ORDER BY seq) AS possession_id
FROM changes
