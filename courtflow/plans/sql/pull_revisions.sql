WITH versions AS (
    SELECT DISTINCT game_id, pulled_at, play_id,
        dense_rank() OVER (PARTITION BY game_id ORDER BY pulled_at) AS pull_no,
        struct_pack(description, action_team, secs_remaining, home_score, away_score) AS content
    FROM plays
),
pulls AS (
    SELECT game_id, pull_no + 1 AS pull_no, pulled_at AS previous_pulled_at, count(*) AS earlier_plays
    FROM versions
    GROUP BY ALL
),
earlier AS (
    SELECT game_id, pull_no + 1 AS pull_no, play_id, content AS earlier_content, true AS matched FROM versions
)
SELECT game_id, pulled_at, previous_pulled_at,
    count(*) - count(matched) AS added,
    earlier_plays - count(matched) AS removed,
    count(matched) FILTER (content IS DISTINCT FROM earlier_content) AS changed,
    count(matched) FILTER (content IS NOT DISTINCT FROM earlier_content) AS unchanged
FROM versions
JOIN pulls USING (game_id, pull_no)
LEFT JOIN earlier USING (game_id, pull_no, play_id)
GROUP BY game_id, pulled_at, previous_pulled_at, earlier_plays
