WITH delivered (table_name, date, resent, unkeyed, known) AS (
    SELECT 'games', date,
           EXISTS (FROM (SELECT * EXCLUDE (stadium, referee) FROM games) s WHERE s IS NOT DISTINCT FROM n),
           game_id IS NULL, EXISTS (FROM games s WHERE s.game_id = n.game_id)
    FROM new_games n
    UNION ALL
    SELECT 'appearances', date, EXISTS (FROM appearances s WHERE s IS NOT DISTINCT FROM n),
           appearance_id IS NULL, EXISTS (FROM appearances s WHERE strip(s.appearance_id) = strip(n.appearance_id))
    FROM new_appearances n
    UNION ALL
    SELECT 'player_valuations', date, EXISTS (FROM player_valuations s WHERE s IS NOT DISTINCT FROM n),
           player_id IS NULL OR parse_day(date) IS NULL,
           EXISTS (FROM player_valuations s WHERE s.player_id = n.player_id AND parse_day(s.date) = parse_day(n.date))
    FROM new_valuations n
)
SELECT table_name,
       CASE WHEN resent THEN 'resent' WHEN unkeyed THEN 'unkeyed' WHEN known THEN 'corrected'
            WHEN parse_day(date) < DATE '2026-05-08' THEN 'late' ELSE 'new' END AS kind,
       count(*) AS row_count, min(parse_day(date)) AS first_date, max(parse_day(date)) AS last_date
FROM delivered
GROUP BY ALL
