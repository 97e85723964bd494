WITH counts AS (
    SELECT player_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (is_current = (end_date IS NOT NULL)) AS flag_errors,
           count(*) FILTER (end_date < effective_date) AS inverted
    FROM player_history GROUP BY ALL
), ordered AS (
    SELECT player_id, effective_date, max(coalesce(end_date, DATE 'infinity')) OVER (
               PARTITION BY player_id ORDER BY effective_date, end_date NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM player_history WHERE end_date IS NULL OR end_date > effective_date
)
SELECT c.*, count(*) FILTER (effective_date > latest_end) AS gap_count,
       count(*) FILTER (effective_date < latest_end) AS overlap_count
FROM counts c LEFT JOIN ordered o ON o.player_id IS NOT DISTINCT FROM c.player_id
GROUP BY ALL
HAVING current_rows <> 1 OR flag_errors + inverted + gap_count + overlap_count > 0
