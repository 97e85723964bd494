SELECT DISTINCT * FROM player_valuations
