-- uses: possessions_all, segment_plays, annotate_plays
WITH counts AS (
    SELECT game_id,
        ifnull(in_view, 0) AS by_view, ifnull(runs, 0)::BIGINT AS by_segments, changes::BIGINT AS by_provider
    FROM (SELECT game_id, sum(possession_change) AS changes FROM annotate_plays GROUP BY ALL)
    LEFT JOIN (SELECT game_id, sum(end_of_possession) AS runs FROM segment_plays GROUP BY ALL) USING (game_id)
    LEFT JOIN (SELECT game_id, count(DISTINCT possession_id) AS in_view FROM possessions_all GROUP BY ALL)
        USING (game_id)
)
SELECT *, greatest(by_view, by_segments, by_provider) - least(by_view, by_segments, by_provider) AS widest_gap
FROM counts
