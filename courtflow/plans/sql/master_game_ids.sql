-- uses: listed_ids
SELECT game_id, min(game_date) AS first_date, max(game_date) AS last_date, count(DISTINCT game_date) AS days_listed
FROM listed_ids
WHERE scanned
GROUP BY game_id
