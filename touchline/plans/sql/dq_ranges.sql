WITH rules (table_name, column_name, low, high) AS (VALUES
    ('appearances', 'minutes_played', 0, 120), ('appearances', 'goals', 0, NULL),
    ('appearances', 'yellow_cards', 0, 2), ('appearances', 'red_cards', NULL, 1),
    ('games', 'home_club_goals', 0, NULL), ('games', 'away_club_goals', 0, NULL), ('games', 'attendance', 0, 150000),
    ('players', 'height_in_cm', 140, 220), ('player_valuations', 'market_value_in_eur', 0, NULL)
), counts AS (
    SELECT table_name, column_name, count(*) FILTER (TRY_CAST(value AS BIGINT) < low) AS below_min,
           count(*) FILTER (TRY_CAST(value AS BIGINT) > high) AS above_max, count(*) AS total_rows
    FROM @source_cells JOIN rules USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, below_min + above_max = 0 AS passed, below_min + above_max AS failed_count,
       below_min, above_max, total_rows
FROM counts
