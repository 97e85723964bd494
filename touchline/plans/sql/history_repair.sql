WITH usable AS (
    SELECT * FROM player_history WHERE player_id IS NOT NULL AND (end_date IS NULL OR end_date > effective_date)
), winners AS (
    SELECT h.*, day, (name, current_club_id, position, market_value_in_eur) AS state
    FROM (SELECT DISTINCT player_id, unnest([effective_date, end_date]) AS day FROM usable) d
    JOIN usable h ON h.player_id = d.player_id AND effective_date <= day AND day < coalesce(end_date, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY h.player_id, day ORDER BY effective_date DESC,
        current_club_id DESC NULLS LAST, market_value_in_eur DESC NULLS LAST,
        position DESC NULLS LAST, name DESC NULLS LAST) = 1
), openings AS (
    SELECT * FROM winners QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_id ORDER BY day)
), final_ends AS (
    SELECT player_id, CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS final_end FROM usable GROUP BY ALL
)
SELECT *, end_date IS NULL AS is_current
FROM (
    SELECT player_id, name, current_club_id, position, market_value_in_eur, day AS effective_date,
           coalesce(lead(day) OVER (PARTITION BY player_id ORDER BY day), final_end) AS end_date
    FROM openings JOIN final_ends USING (player_id)
)
UNION ALL
SELECT * FROM player_history WHERE player_id IS NULL
