SELECT appearance_id, game_id, player_id, player_club_id, parse_day(date) AS date,
       strip(competition_id) AS competition_id, coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
       coalesce(minutes_played, 0) AS minutes_played, coalesce(yellow_cards, 0) AS yellow_cards,
       coalesce(red_cards, 0) AS red_cards
FROM (SELECT DISTINCT * FROM appearances)
