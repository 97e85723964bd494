WITH screened AS (
    SELECT h.*, CASE WHEN NOT is_current THEN NULL WHEN deleted IS NULL THEN 'absent' WHEN deleted THEN 'deleted' END
                    AS close_reason
    FROM player_history h
    LEFT JOIN (SELECT player_id, bool_or(is_deleted IS true) AS deleted FROM players_day2 GROUP BY ALL) s
        ON s.player_id IS NOT DISTINCT FROM h.player_id
)
SELECT * REPLACE (CASE WHEN close_reason IS NULL THEN end_date ELSE DATE '2026-05-23' END AS end_date,
                  is_current AND close_reason IS NULL AS is_current)
FROM screened
