-- Current plays with their lower-cased text (empty for null), their teams by role, and the points in the text.
-- uses: current_plays
SELECT *,
    coalesce(lower(description), '') AS words,
    if(action_team = 'away', away, home) AS actor,
    if(action_team = 'away', home, away) AS other,
    contains(words, 'made')::INT
        * if(contains(words, 'three point'), 3, if(contains(words, 'made free throw'), 1, 2)) AS text_points
FROM current_plays
