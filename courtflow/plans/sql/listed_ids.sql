-- Every well-formed id on a schedule page, and whether its day is scanned.
SELECT game_date, fetched_at, regexp_extract(element, '[0-9]+')::BIGINT AS game_id,
    game_date >= DATE '2023-10-01' AND game_date < DATE '2024-03-07' AS scanned
FROM (SELECT game_date, fetched_at, unnest(game_ids) AS element FROM scoreboards)
WHERE regexp_full_match(element, '[[:space:]]*[0-9]{1,18}[[:space:]]*')
