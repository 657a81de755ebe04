-- uses: possessions
SELECT home AS team, row_number() OVER (ORDER BY home) - 1 AS team_index FROM possessions GROUP BY home
