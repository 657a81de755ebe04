SELECT DISTINCT team_id, team, game_id
FROM teams JOIN team_schedules USING (team_id)
WHERE season = '2023-24' AND game_id IS NOT NULL
