-- uses: team_game_stats
SELECT if(unit = 'offence', team, opponent) AS team, unit,
    (sum(points) - sum(free_throw_made)) / nullif(2 * sum(shot_attempt), 0) AS effective_fg,
    sum(turnover) / sum(possessions) AS turnover_rate,
    sum(offensive_rebound) / nullif(sum(offensive_rebound + defensive_rebound), 0) AS offensive_rebound_rate,
    sum(free_throw_attempt) / nullif(sum(shot_attempt), 0) AS free_throw_rate
FROM (SELECT *, unnest(['offence', 'defence']) AS unit FROM team_game_stats)
GROUP BY 1, 2
