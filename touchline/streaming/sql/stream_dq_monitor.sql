WITH screened AS (
    SELECT date_trunc('week', parse_day(date))::DATE AS week_start, player_id IS NULL OR game_id IS NULL AS null_key,
           goals < 0 OR minutes_played < 0 AS negative,
           player_id IS NOT NULL AND (player_id IN (SELECT player_id FROM players)) IS NOT true AS orphan
    FROM appearances
)
SELECT week_start, count(*) AS total_rows, count(*) FILTER (null_key) AS null_keys,
       count(*) FILTER (negative) AS negative_values, count(*) FILTER (orphan) AS orphan_rows,
       count(*) FILTER (null_key OR negative OR orphan) AS bad_rows, 100 * bad_rows > 3 * total_rows AS alert
FROM screened
GROUP BY week_start
