-- uses: worded_plays
WITH labelled AS (
    SELECT *,
        CASE
            WHEN regexp_matches(words, 'turn ?over') THEN 'turnover'
            WHEN contains(words, 'timeout') THEN 'timeout'
            WHEN contains(words, 'offensive rebound') THEN 'clock_reset'
            WHEN regexp_matches(words, ' (made|missed) ') AND NOT contains(words, 'free throw') THEN
                if(contains(words, 'three point'), 'three', if(regexp_matches(words, 'layup|dunk'), 'paint', 'two'))
                    || if(contains(words, ' made '), '_made', '_missed')
        END AS outcome
    FROM worded_plays
),
timed AS (
    SELECT *, row_number() OVER by_id AS place,
        lag(secs_remaining_absolute) OVER by_id - secs_remaining_absolute AS gap
    FROM labelled
    WHERE outcome IS NOT NULL
    WINDOW by_id AS (PARTITION BY game_id ORDER BY play_id)
)
SELECT game_id, play_id, place::INT AS event_no, date, half,
    CASE action_team WHEN 'home' THEN home WHEN 'away' THEN away END AS team,
    outcome, if(gap >= 0, gap, NULL) AS elapsed
FROM timed
