-- uses: worded_plays
SELECT game_id, play_id, date, home AS home_team, away AS away_team,
    home_favored_by, total_line, referees, arena_location, arena,
    actor AS action_team, description, secs_remaining, play_length, away_score, home_score, foul,
    if(shot_team IS NULL, NULL, actor) AS shot_team, shot_outcome, shooter, assist, three_pt, free_throw
FROM worded_plays
