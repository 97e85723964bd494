WITH pairs AS (
    SELECT b.player_id,
           bool_or(h.n IS NOT NULL AND b.current_club_id IS DISTINCT FROM h.current_club_id) AS club_changed,
           bool_or(h.n IS NOT NULL AND b.position IS DISTINCT FROM h.position) AS position_changed,
           bool_or(h.n IS NOT NULL AND b.market_value_in_eur IS DISTINCT FROM h.market_value_in_eur) AS value_changed,
           count(DISTINCT b.n) AS batch_rows, count(DISTINCT h.n) AS current_rows
    FROM (SELECT *, row_number() OVER () AS n FROM players_day2) b
    LEFT JOIN (SELECT *, row_number() OVER () AS n FROM player_history WHERE is_current) h
        ON b.player_id IS NOT DISTINCT FROM h.player_id
    GROUP BY ALL
)
SELECT player_id, CASE WHEN current_rows = 0 THEN 'new'
                       WHEN club_changed OR position_changed OR value_changed THEN 'changed'
                       ELSE 'unchanged' END AS change_type,
       * EXCLUDE (player_id)
FROM pairs
