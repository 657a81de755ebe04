SELECT piece::BIGINT AS game_id, count(*) AS files
FROM (SELECT regexp_split_to_array(file_name, '[._]')[2] AS piece FROM landing_files)
WHERE regexp_full_match(piece, '[0-9]{1,18}')
GROUP BY ALL
