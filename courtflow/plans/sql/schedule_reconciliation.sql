-- uses: listed_ids
WITH known AS (
    SELECT game_id FROM listed_ids UNION SELECT game_id FROM team_schedules UNION SELECT game_id FROM plays
),
sources AS (
    SELECT game_id,
        game_id IN (SELECT game_id FROM listed_ids) AS on_scoreboard,
        (SELECT count(DISTINCT team_id) FROM team_schedules page WHERE page.game_id = known.game_id) AS listing_teams,
        game_id IN (SELECT game_id FROM plays) AS "stored"
    FROM known
    WHERE game_id IS NOT NULL
)
SELECT *, on_scoreboard AND "stored" AND listing_teams = 2 AS agreed FROM sources
