"""DataFrame transformations for plays, possessions, games and schedules."""
