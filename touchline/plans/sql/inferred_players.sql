WITH mentions AS (
    SELECT * FROM (
        SELECT player_id, date, nullif(strip(player_name), '') AS name, true AS played
        FROM (SELECT DISTINCT * FROM appearances)
        UNION ALL
        SELECT player_id, date, NULL, false FROM (SELECT DISTINCT * FROM player_valuations)
    ) ANTI JOIN players USING (player_id)
    WHERE player_id IS NOT NULL
), commonest AS (
    SELECT player_id, name FROM mentions WHERE name IS NOT NULL GROUP BY player_id, name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, name) = 1
)
SELECT player_id::VARCHAR AS player_id, commonest.name, 'Unknown' AS position, min(parse_day(date)) AS first_seen,
       count(*) FILTER (played) AS appearance_rows, count(*) FILTER (NOT played) AS valuation_rows
FROM mentions LEFT JOIN commonest USING (player_id)
GROUP BY ALL
