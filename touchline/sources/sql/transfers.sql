WITH daily AS (
    SELECT * FROM @dated_valuations
    WHERE current_club_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, date
                               ORDER BY current_club_id DESC, market_value_in_eur DESC NULLS LAST) = 1
)
SELECT date, market_value_in_eur, current_club_id AS to_club,
       lag(current_club_id) OVER (PARTITION BY player_id ORDER BY date) AS from_club
FROM daily
QUALIFY from_club <> to_club
