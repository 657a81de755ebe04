-- uses: listed_lines
WITH snapshots AS (
    SELECT file_name, list_distinct(list(game_id)) AS members, count(*) FILTER (game_id IS NULL) AS bad_lines
    FROM listed_lines
    WHERE regexp_full_match(file_name, 'game_ids_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
    GROUP BY file_name
),
steps AS (
    SELECT *, lag(members, 1, []) OVER (ORDER BY file_name) AS earlier FROM snapshots
)
SELECT file_name, len(members) AS ids, bad_lines,
    len(members) - shared AS entered, len(earlier) - shared AS departed, shared AS stayed
FROM (SELECT *, len(list_intersect(members, earlier)) AS shared FROM steps)
