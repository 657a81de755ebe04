-- uses: possession_plays, play_scoring, play_events, current_plays
SELECT game_id, date, home, away, possession_id, poss_team, def_team,
    if(poss_team = away, 'away', 'home') AS poss_team_home_away,
    max(counted.starting_secs) AS possession_start_time,
    min(source.secs_remaining) AS possession_end_time,
    max(scored.home_score) AS home_score,
    max(scored.away_score) AS away_score,
    sum(scored.play_length)::BIGINT AS play_length,
    sum(counted.points) AS possession_points,
    if(poss_team = home, possession_points, 0) AS home_poss_score,
    if(poss_team = away, possession_points, 0) AS away_poss_points,
    count(*) FILTER (flags.turnover) AS turnover,
    count(*) FILTER (flags.steal) AS steal,
    count(*) FILTER (flags.shot_attempt) - count(*) FILTER (flags.free_throw_attempt) AS shot_attempt,
    count(*) FILTER (flags.made_shot) - count(*) FILTER (flags.made_free_throw) AS made_shot,
    count(*) FILTER (flags.shot_3pt_flag) AS three_point_shot,
    count(*) FILTER (flags.free_throw_attempt) AS free_throw_attempt,
    count(*) FILTER (flags.made_free_throw) AS free_throw_made,
    count(*) FILTER (flags.block) AS block,
    count(*) FILTER (flags.offensive_rebound) AS offensive_rebound,
    count(*) FILTER (flags.defensive_rebound) AS defensive_rebound
FROM possession_plays counted
JOIN play_scoring scored USING (game_id, play_id)
JOIN play_events flags USING (game_id, play_id)
JOIN current_plays source USING (game_id, play_id)
GROUP BY game_id, date, home, away, possession_id, poss_team, def_team
