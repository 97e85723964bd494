WITH daily AS (
    SELECT * FROM @dated_valuations
    QUALIFY row_number() OVER (PARTITION BY player_id, date
                               ORDER BY market_value_in_eur DESC NULLS LAST, current_club_id DESC NULLS LAST) = 1
), openings AS (
    SELECT * FROM daily
    WINDOW days AS (PARTITION BY player_id ORDER BY date)
    QUALIFY row_number() OVER days = 1 OR market_value_in_eur IS DISTINCT FROM lag(market_value_in_eur) OVER days
         OR current_club_id IS DISTINCT FROM lag(current_club_id) OVER days
)
SELECT player_id, (row_number() OVER starts)::INT AS version, market_value_in_eur, current_club_id,
       date AS effective_date, lead(date) OVER starts AS end_date, end_date IS NULL AS is_current
FROM openings
WINDOW starts AS (PARTITION BY player_id ORDER BY date)
