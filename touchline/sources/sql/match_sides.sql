SELECT game_id, date, home_club_id AS club_id, away_club_id AS opponent_id,
       home_club_goals AS goals_for, away_club_goals AS goals_against
FROM @played_matches
UNION ALL
SELECT game_id, date, away_club_id, home_club_id, away_club_goals, home_club_goals
FROM @played_matches
