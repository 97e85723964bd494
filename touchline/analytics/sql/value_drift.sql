WITH valued AS (
    SELECT player_club_domestic_competition_id AS competition_id, year(date)::INT AS season_year,
           market_value_in_eur AS value
    FROM @silver_valuations
), shares AS (
    SELECT competition_id, season_year, low, count(*) AS n,
           (count(*) FILTER (value >= low AND value < high) + 1) / (count(*) + 5) AS share
    FROM (SELECT *, unnest(['-inf'::DOUBLE, 1e5, 1e6, 1e7, 1e8]) AS low,
                 unnest([1e5, 1e6, 1e7, 1e8, 'inf'::DOUBLE]) AS high
          FROM valued WHERE value IS NOT NULL)
    GROUP BY ALL
)
SELECT a.competition_id, a.season_year, a.n AS row_count, b.n AS previous_rows,
       sum((a.share - b.share) * ln(a.share / b.share)) AS drift
FROM shares a
JOIN shares b ON b.competition_id = a.competition_id AND b.low = a.low AND b.season_year = a.season_year - 1
GROUP BY ALL
