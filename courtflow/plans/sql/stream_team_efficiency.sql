-- uses: team_efficiency
FROM team_efficiency
