-- uses: possessions
SELECT game_id, poss_team AS team, def_team AS opponent, min(date) AS date,
    count(*) AS possessions, sum(possession_points) AS points, sum(ifnull(play_length, 0))::BIGINT AS seconds,
    sum(COLUMNS([
        'turnover', 'steal', 'shot_attempt', 'made_shot', 'three_point_shot',
        'free_throw_attempt', 'free_throw_made', 'block', 'offensive_rebound', 'defensive_rebound'
    ]))::BIGINT
FROM possessions
WHERE poss_team IS NOT NULL
GROUP BY game_id, poss_team, def_team
