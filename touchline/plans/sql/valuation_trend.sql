SELECT player_id, date, market_value_in_eur,
       CASE WHEN player_id IS NOT NULL THEN avg(market_value_in_eur) OVER (
           PARTITION BY player_id ORDER BY date NULLS LAST, market_value_in_eur NULLS LAST ROWS 2 PRECEDING
       ) END AS rolling_average
FROM @silver_valuations
