SELECT player_id, name, current_club_id, position, market_value_in_eur,
       DATE '2026-05-08' AS effective_date, NULL::DATE AS end_date, true AS is_current
FROM players
