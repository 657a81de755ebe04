-- uses: final_scores
WITH RECURSIVE links AS (
    SELECT home AS team, away AS neighbour FROM final_scores UNION SELECT away, home FROM final_scores
),
reachable AS (
    SELECT team, team AS reached FROM links
    UNION
    SELECT neighbour, reached FROM reachable JOIN links USING (team) WHERE reached < neighbour
),
members AS (
    SELECT team, min(reached) AS component, (SELECT count(*) FROM final_scores WHERE home = team) AS hosted
    FROM reachable
    GROUP BY team
)
SELECT team, component, count(*) OVER together AS teams, (sum(hosted) OVER together)::BIGINT AS games
FROM members
WINDOW together AS (PARTITION BY component)
