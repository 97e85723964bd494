WITH player_history AS (SELECT * REPLACE (DATE '2026-05-23' AS effective_date) FROM @scd2_first_load)
SELECT * FROM @scd2_merge
