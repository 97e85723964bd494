SELECT game_id, date, player_id, club_id, opponent_id, goals_for, goals_against,
       CASE sign(goals_for - goals_against) WHEN 1 THEN 'win' WHEN 0 THEN 'draw' ELSE 'loss' END AS result
FROM (SELECT DISTINCT game_id, parse_day(date) AS date, player_id, player_club_id AS club_id FROM appearances)
JOIN @match_sides USING (game_id, date, club_id)
WHERE player_id IS NOT NULL
