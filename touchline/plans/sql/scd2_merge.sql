WITH versioned AS (SELECT player_id AS id, true AS hit FROM @scd2_changes WHERE change_type <> 'unchanged')
SELECT h.* REPLACE (CASE WHEN hit AND is_current THEN DATE '2026-05-23' ELSE end_date END AS end_date,
                    is_current AND hit IS NULL AS is_current)
FROM player_history h LEFT JOIN versioned ON id IS NOT DISTINCT FROM player_id
UNION ALL
SELECT player_id, name, current_club_id, position, market_value_in_eur, DATE '2026-05-23', NULL, true
FROM players_day2 JOIN versioned ON id IS NOT DISTINCT FROM player_id
