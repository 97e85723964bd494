SELECT as_of, player_id, current_club_id, position, market_value_in_eur, effective_date
FROM (VALUES (DATE '2022-01-01'), (DATE '2024-01-01'), (DATE '2026-05-08')) AS days (as_of)
JOIN player_history ON effective_date <= as_of AND (end_date IS NULL OR end_date > as_of)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, player_id ORDER BY effective_date DESC, current_club_id DESC NULLS LAST,
                           market_value_in_eur DESC NULLS LAST, position DESC NULLS LAST) = 1
