SELECT * FROM player_history WHERE is_current
