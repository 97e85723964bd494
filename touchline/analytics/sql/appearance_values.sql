SELECT appearance_id, game_id, a.player_id, a.date, v.date AS valuation_date, market_value_in_eur,
       (a.date - v.date)::INT AS age_days
FROM (SELECT *, row_number() OVER () AS n FROM @distinct_appearances) a
LEFT JOIN (SELECT * FROM @dated_valuations WHERE market_value_in_eur IS NOT NULL) v
    ON v.player_id = a.player_id AND v.date <= a.date
QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.date DESC, market_value_in_eur DESC) = 1
