SELECT column_name,
    count(*) FILTER (filled) AS non_null_rows,
    count(*) FILTER (NOT filled) AS null_rows,
    count(DISTINCT game) FILTER (filled) AS games
FROM (
    UNPIVOT (SELECT game_id AS game, COLUMNS(*) IS NOT NULL FROM plays)
    ON COLUMNS(* EXCLUDE (game)) INTO NAME column_name VALUE filled
)
GROUP BY column_name
