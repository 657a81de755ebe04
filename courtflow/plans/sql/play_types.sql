-- uses: worded_plays
SELECT game_id, play_id,
    if(regexp_matches(words, 'turn ?over'), 'Turnover', if(contains(words, 'foul'), 'Foul', NULL)) AS play_type,
    contains(words, 'layup')::INT AS paint_attempt,
    regexp_matches(words, 'layup|dunk')::INT AS paint_or_dunk
FROM worded_plays
