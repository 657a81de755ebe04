-- uses: possessions
SELECT game_id FROM possessions GROUP BY game_id HAVING bool_or(possession_end_time = 0)
