WITH daily AS (
    SELECT delivery, player_id, parse_day(date) AS day, max(market_value_in_eur) AS value
    FROM (SELECT *, 1 AS delivery FROM player_valuations UNION ALL SELECT *, 2 FROM new_valuations)
    WHERE player_id IS NOT NULL AND day IS NOT NULL AND market_value_in_eur IS NOT NULL
    GROUP BY ALL
), before AS (
    SELECT *, avg(value::DOUBLE) OVER (PARTITION BY player_id ORDER BY day ROWS 2 PRECEDING) AS mean
    FROM daily WHERE delivery = 1
), after AS (
    SELECT *, avg(value::DOUBLE) OVER (PARTITION BY player_id ORDER BY day ROWS 2 PRECEDING) AS mean
    FROM (SELECT player_id, day, arg_max(value, delivery) AS value FROM daily GROUP BY ALL)
)
SELECT player_id::VARCHAR AS player_id, day AS date, a.value::DOUBLE AS market_value_in_eur, a.mean AS rolling_average,
       b.mean AS previous_average, if(b.value IS NULL, 'inserted', 'updated') AS action
FROM after a LEFT JOIN before b USING (player_id, day)
WHERE a.value IS DISTINCT FROM b.value OR a.mean <> b.mean
