-- Every value of the six source tables as text, with its table and column.
WITH cells AS (
    SELECT 'players' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM games)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'appearances', * FROM (SELECT COLUMNS(*)::VARCHAR FROM appearances)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clubs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM clubs)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'competitions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM competitions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_valuations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM player_valuations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT *, regexp_matches(
    column_name, '((player|game|club)_id|goals|assists|cards|played|eur|cm|size|season|attendance)$'
) AS is_integer
FROM cells
