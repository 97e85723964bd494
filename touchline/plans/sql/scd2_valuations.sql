WITH batches AS (
    SELECT player_id::VARCHAR AS player_id, parse_day(date) AS date,
           market_value_in_eur::DOUBLE AS market_value_in_eur, current_club_id, effective_date
    FROM (SELECT *, DATE '2026-05-08' AS effective_date FROM player_valuations
          UNION ALL SELECT *, DATE '2026-05-23' FROM new_valuations)
), kept AS (
    SELECT * FROM batches
    QUALIFY row_number() OVER (PARTITION BY player_id, date, effective_date
                               ORDER BY market_value_in_eur DESC NULLS LAST, current_club_id DESC NULLS LAST) = 1
), versions AS (
    SELECT * REPLACE (min(effective_date) AS effective_date) FROM kept GROUP BY ALL
)
SELECT *, lead(effective_date) OVER (PARTITION BY player_id, date ORDER BY effective_date) AS end_date,
       end_date IS NULL AS is_current
FROM versions
