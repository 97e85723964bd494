SELECT * FROM games UNION ALL BY NAME SELECT * FROM new_games
