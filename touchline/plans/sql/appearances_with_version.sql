SELECT appearance_id, game_id, a.player_id, date, effective_date, current_club_id, position, market_value_in_eur
FROM (SELECT *, row_number() OVER () AS n FROM @distinct_appearances) a
LEFT JOIN player_history h
    ON h.player_id = a.player_id AND effective_date <= date AND coalesce(end_date, DATE 'infinity') > date
QUALIFY row_number() OVER (PARTITION BY n ORDER BY effective_date DESC, current_club_id DESC NULLS LAST,
                           market_value_in_eur DESC NULLS LAST, position DESC NULLS LAST) = 1
