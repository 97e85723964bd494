SELECT DISTINCT game_id, parse_day(date) AS date, home_club_id, away_club_id, home_club_goals, away_club_goals
FROM games
WHERE game_id IS NOT NULL AND parse_day(date) IS NOT NULL AND home_club_id <> away_club_id
  AND home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
