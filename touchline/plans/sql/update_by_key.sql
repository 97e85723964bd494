WITH updates AS (
    SELECT *, parse_day(date) AS day FROM new_valuations WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY day DESC, market_value_in_eur DESC NULLS LAST,
                               current_club_id DESC NULLS LAST) = 1
)
SELECT p.player_id, name, position, if(day IS NULL, p.current_club_id, u.current_club_id) AS current_club_id,
       if(day IS NULL, p.market_value_in_eur, u.market_value_in_eur) AS market_value_in_eur,
       day IS NOT NULL AS was_updated
FROM players p LEFT JOIN updates u ON u.player_id = p.player_id
