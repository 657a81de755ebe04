-- uses: possessions
WITH marked AS (
    SELECT poss_team AS team, possession_points AS points,
        EXISTS (
            FROM possessions lost
            WHERE lost.game_id = trip.game_id AND lost.possession_id = trip.possession_id - 1
                AND lost.poss_team = trip.def_team AND lost.turnover > 0
        ) AS follows
    FROM possessions trip
    WHERE poss_team IS NOT NULL
)
SELECT team, count(*) FILTER (follows) AS after_turnover, sum(if(follows, points, 0)) AS points_off_turnovers,
    avg(points) FILTER (follows) AS mean_after_turnover, avg(points) FILTER (NOT follows) AS mean_otherwise
FROM marked
GROUP BY team
