-- uses: worded_plays
SELECT team,
    (row_number() OVER (PARTITION BY team ORDER BY baskets DESC, points DESC, assist, shooter))::INT AS pair_rank,
    assist, shooter, baskets, points
FROM (
    SELECT actor AS team, assist, shooter, count(*) AS baskets, sum(if(three_pt, 3, 2))::BIGINT AS points
    FROM worded_plays
    WHERE shot_outcome = 'made' AND shooter IS NOT NULL AND assist IS NOT NULL
    GROUP BY ALL
)
QUALIFY pair_rank <= 3
