-- uses: possessions_all, invalid_games
FROM possessions_all ANTI JOIN invalid_games USING (game_id)
