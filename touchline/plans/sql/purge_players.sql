WITH a AS (FROM appearances UNION ALL FROM new_appearances),
v AS (FROM player_valuations UNION ALL FROM new_valuations),
stored (layer, table_name, ids) AS (
    SELECT 'bronze', 'players', list(player_id) FROM players_day2
    UNION ALL SELECT 'bronze', 'appearances', list(player_id) FROM a
    UNION ALL SELECT 'bronze', 'player_valuations', list(player_id) FROM v
    UNION ALL SELECT 'silver', 'dim_players', list(player_id) FROM (SELECT DISTINCT * FROM players_day2)
    UNION ALL SELECT 'silver', 'fact_appearances', list(player_id) FROM (SELECT DISTINCT * FROM a)
    UNION ALL SELECT 'silver', 'player_valuations', list(player_id) FROM (SELECT DISTINCT * FROM v)
    UNION ALL SELECT 'silver', 'player_history', list(player_id) FROM player_history
    UNION ALL SELECT 'gold', 'player_valuation_trend', list(player_id) FROM (SELECT DISTINCT * FROM v)
    UNION ALL SELECT 'gold', 'player_performance', list(player_id)
              FROM (SELECT DISTINCT player_id, year(parse_day(date)) AS season FROM a) WHERE COLUMNS(*) IS NOT NULL
)
SELECT layer, table_name, count(erased.player_id) AS rows_erased, count(DISTINCT erased.player_id) AS players_erased,
       count(*) - rows_erased AS rows_left
FROM (SELECT layer, table_name, unnest(ids) AS id FROM stored)
LEFT JOIN (SELECT DISTINCT player_id FROM players_day2 WHERE is_deleted) erased ON id = erased.player_id
GROUP BY layer, table_name
