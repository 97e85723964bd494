SELECT player_id, parse_day(date) AS date, market_value_in_eur, current_club_id
FROM player_valuations
WHERE player_id IS NOT NULL AND parse_day(date) IS NOT NULL
