-- uses: possessions
FROM possessions
