-- uses: segment_plays
SELECT game_id, possession_no, possession_team, count(*) AS play_count,
    first(play_start_time ORDER BY play_id2) AS start_time,
    last(secs_remaining ORDER BY play_id2) AS end_time,
    sum(play_length_2)::BIGINT AS seconds
FROM (
    SELECT *,
        (sum(end_of_possession) OVER (PARTITION BY game_id ORDER BY play_id2) - end_of_possession + 1)::BIGINT
            AS possession_no
    FROM segment_plays
)
GROUP BY ALL
