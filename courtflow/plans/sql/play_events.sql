-- uses: worded_plays
SELECT game_id, play_id,
    CASE
        WHEN evidence IN ('steal', 'defensive rebound', 'block') THEN other
        WHEN evidence IS NOT NULL THEN actor
    END AS poss_team_obvious,
    contains(words, 'turnover')::INT AS turnover,
    contains(words, 'steal')::INT AS steal,
    regexp_matches(words, 'made|missed')::INT AS shot_attempt,
    contains(words, 'made')::INT AS made_shot,
    contains(words, 'three point')::INT AS shot_3pt_flag,
    contains(words, 'free throw')::INT AS free_throw_attempt,
    contains(words, 'made free throw')::INT AS made_free_throw,
    contains(words, 'block')::INT AS block,
    contains(words, 'offensive rebound')::INT AS offensive_rebound,
    contains(words, 'defensive rebound')::INT AS defensive_rebound
FROM (
    SELECT *, list_filter(
        ['turnover', 'steal', 'made', 'missed', 'offensive rebound', 'defensive rebound', 'block'],
        lambda phrase: contains(words, phrase)
    )[1] AS evidence
    FROM worded_plays
)
