WITH people AS (
    SELECT player_id, min(parse_day(date_of_birth)) AS born, min(strip(position)) AS label FROM players GROUP BY ALL
), valued AS (
    SELECT player_id, parse_day(date) AS day, market_value_in_eur::DOUBLE AS value
    FROM (SELECT DISTINCT * FROM player_valuations)
)
SELECT standard_position(label) AS position,
       (strftime(day, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) // 10000 AS age, count(*) AS valuations,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM valued JOIN people USING (player_id)
WHERE value > 0 AND day >= born
GROUP BY ALL
