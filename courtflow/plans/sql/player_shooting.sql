-- uses: worded_plays
SELECT actor AS team, shooter, count(DISTINCT game_id) AS games,
    count(*) FILTER (worth = 2) AS two_attempts, count(*) FILTER (worth = 2 AND made) AS two_made,
    count(*) FILTER (worth = 3) AS three_attempts, count(*) FILTER (worth = 3 AND made) AS three_made,
    count(*) FILTER (worth = 1) AS free_throw_attempts, count(*) FILTER (worth = 1 AND made) AS free_throw_made,
    sum(if(made, worth, 0))::BIGINT AS points,
    avg(if(made, worth / 2, 0)) FILTER (worth > 1) AS effective_fg
FROM (SELECT *, if(free_throw, 1, if(three_pt, 3, 2)) AS worth, shot_outcome = 'made' AS made FROM worded_plays)
WHERE shooter IS NOT NULL AND shot_outcome IN ('made', 'missed')
GROUP BY actor, shooter
