WITH day1 AS (
    SELECT 'players' AS table_name, player_id, current_club_id, market_value_in_eur, position FROM players
    UNION ALL SELECT 'player_valuations', player_id, current_club_id, market_value_in_eur, NULL FROM player_valuations
), day2 AS (
    SELECT 'players' AS table_name, player_id, current_club_id, market_value_in_eur, position FROM players_day2
    UNION ALL SELECT * FROM day1 WHERE table_name = 'player_valuations'
    UNION ALL SELECT 'player_valuations', player_id, current_club_id, market_value_in_eur, NULL FROM new_valuations
), verdicts AS (
    SELECT n.table_name, n.player_id, count(o.table_name) = 0 AS is_new,
           bool_or(o.table_name IS NOT NULL AND n IS DISTINCT FROM o) AS is_changed
    FROM day2 n LEFT JOIN day1 o ON o.table_name = n.table_name AND o.player_id IS NOT DISTINCT FROM n.player_id
    GROUP BY ALL
), history AS (
    SELECT o.table_name, is_changed IS NOT true AS is_current
    FROM day1 o LEFT JOIN verdicts v ON v.table_name = o.table_name AND v.player_id IS NOT DISTINCT FROM o.player_id
    UNION ALL
    SELECT n.table_name, true
    FROM day2 n JOIN verdicts v ON v.table_name = n.table_name AND v.player_id IS NOT DISTINCT FROM n.player_id
    WHERE is_new OR is_changed
)
SELECT *
FROM (SELECT table_name, count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
             count(*) FILTER (NOT is_current) AS closed_rows FROM history GROUP BY ALL)
JOIN (SELECT table_name, count(*) FILTER (is_new) AS new_keys, count(*) FILTER (is_changed) AS changed_keys
      FROM verdicts GROUP BY ALL) USING (table_name)
UNION ALL
SELECT 'games', (SELECT count(*) FROM games) + (SELECT count(*) FROM new_games), NULL, NULL, NULL, NULL
