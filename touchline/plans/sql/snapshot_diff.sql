WITH greatest_values AS (
    SELECT day, player_id, max(COLUMNS(* EXCLUDE (day, player_id, is_deleted)))::VARCHAR
    FROM (SELECT *, 1 AS day FROM players UNION ALL BY NAME SELECT *, 2 AS day FROM players_day2)
    WHERE player_id IS NOT NULL GROUP BY day, player_id
), cells AS (
    SELECT player_id, column_name, min(day) AS first_day, max(day) AS last_day,
           max(value) FILTER (day = 1) AS old_value, max(value) FILTER (day = 2) AS new_value
    FROM greatest_values UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day, player_id))))
    GROUP BY ALL
)
SELECT player_id, 'update' AS change_type, column_name, old_value, new_value
FROM cells WHERE first_day < last_day AND old_value IS DISTINCT FROM new_value
UNION
SELECT player_id, if(first_day = 2, 'insert', 'delete'), NULL, NULL, NULL FROM cells WHERE first_day = last_day
