WITH daily AS (
    SELECT player_id, parse_day(date) AS day, max(market_value_in_eur) AS value
    FROM (SELECT * FROM player_valuations UNION ALL SELECT * FROM new_valuations)
    GROUP BY ALL
)
SELECT player_id, latest_date, series[1] AS latest_value, series[2] AS previous_value,
       list_avg(series[1:3]) AS rolling_average
FROM (SELECT player_id, max(day) AS latest_date, list(value ORDER BY day DESC) AS series
      FROM daily WHERE COLUMNS(*) IS NOT NULL GROUP BY player_id)
