-- Every line of the id lists with its id, which is null for a bad line.
SELECT file_name,
    TRY_CAST(regexp_extract(line_text, '^[[:space:]]*([0-9]{1,18})[[:space:]]*$', 1) AS BIGINT) AS game_id
FROM id_list_lines
