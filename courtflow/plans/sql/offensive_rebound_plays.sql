-- uses: worded_plays
SELECT game_id, date, home, away, play_id, half, secs_remaining, description, action_team, home_score, away_score
FROM worded_plays
WHERE contains(words, 'offensive rebound')
