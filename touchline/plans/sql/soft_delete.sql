SELECT player_id, date, market_value_in_eur, current_club_id,
       (player_id IN (SELECT player_id FROM players_day2 WHERE is_deleted)) IS true AS is_deleted
FROM player_valuations
