WITH moves AS (SELECT *, coalesce(market_value_in_eur, 0) AS value FROM @transfers)
SELECT club_id, year(date)::INT AS season_year, sum(came)::BIGINT AS arrivals, sum(1 - came)::BIGINT AS departures,
       sum(came * value)::BIGINT AS value_in, sum((1 - came) * value)::BIGINT AS value_out,
       sum((2 * came - 1) * value)::BIGINT AS net_value
FROM (SELECT *, to_club AS club_id, 1 AS came FROM moves UNION ALL SELECT *, from_club, 0 FROM moves)
GROUP BY ALL
