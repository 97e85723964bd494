SELECT table_name, check_type, column_name, violation_count = 0 AS passed, violation_count, total_rows
FROM (
    SELECT 'appearances', 'not_null', 'player_id', count(*) - count(player_id), count(*) FROM appearances
    UNION ALL
    SELECT 'appearances', 'not_null', 'game_id', count(*) - count(game_id), count(*) FROM appearances
    UNION ALL
    SELECT 'games', 'not_null', 'game_id', count(*) - count(game_id), count(*) FROM games
    UNION ALL
    SELECT 'appearances', 'range', 'minutes_played', count(*) FILTER (minutes_played < 0), count(*) FROM appearances
    UNION ALL
    SELECT 'appearances', 'range', 'goals', count(*) FILTER (goals < 0), count(*) FROM appearances
    UNION ALL
    SELECT 'appearances', 'referential', 'player_id', count(DISTINCT player_id), (SELECT count(*) FROM appearances)
    FROM appearances ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'appearances', 'duplicate', 'appearance_id', count(*) - count(DISTINCT [appearance_id]), count(*)
    FROM appearances
    UNION ALL
    SELECT 'games', 'duplicate', 'game_id', count(*) - count(DISTINCT [game_id]), count(*) FROM games
) AS checks (table_name, check_type, column_name, violation_count, total_rows)
