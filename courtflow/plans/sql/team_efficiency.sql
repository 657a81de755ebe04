-- uses: possessions
SELECT team, count(DISTINCT game_id) AS games,
    count(*) FILTER (attacks) AS off_possessions,
    count(*) FILTER (NOT attacks) AS def_possessions,
    avg(possession_points) FILTER (attacks) AS off_points_per_possession,
    avg(possession_points) FILTER (NOT attacks) AS def_points_per_possession,
    avg(play_length) FILTER (attacks) AS off_seconds_per_possession,
    avg(play_length) FILTER (NOT attacks) AS def_seconds_per_possession
FROM (SELECT *, unnest([poss_team, def_team]) AS team, unnest([true, false]) AS attacks FROM possessions)
WHERE poss_team IS NOT NULL
GROUP BY team
