SELECT table_name, unnest(columns) AS column_name
FROM (VALUES
    ('players', ['player_id', 'name', 'position', 'current_club_id']),
    ('games', ['game_id', 'competition_id', 'season', 'date',
               'home_club_id', 'away_club_id', 'home_club_goals', 'away_club_goals']),
    ('appearances', ['appearance_id', 'game_id', 'player_id', 'minutes_played', 'goals', 'assists']),
    ('clubs', ['club_id', 'name']),
    ('competitions', ['competition_id', 'name']),
    ('player_valuations', ['player_id', 'date', 'market_value_in_eur'])
) AS required (table_name, columns)
