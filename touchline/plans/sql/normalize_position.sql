SELECT player_id, position AS source_position, standard_position(position) AS position FROM players
