WITH g AS (SELECT parse_day(date) AS day, * FROM (SELECT DISTINCT * FROM @append_rows)),
     a AS (SELECT parse_day(date) AS day, * FROM (FROM appearances UNION FROM new_appearances)),
     v AS (SELECT parse_day(date) AS day FROM (FROM player_valuations UNION FROM new_valuations))
SELECT 'silver' AS layer, 'dim_date' AS table_name, count(DISTINCT day) AS row_count, max(day) AS last_date FROM g
UNION ALL SELECT 'silver', 'dim_players', count(DISTINCT t), NULL FROM players_day2 t
UNION ALL SELECT 'silver', 'dim_clubs', count(DISTINCT t), NULL FROM clubs t
UNION ALL SELECT 'silver', 'dim_competitions', count(DISTINCT t), NULL FROM competitions t
UNION ALL SELECT 'silver', 'fact_appearances', count(*), max(day) FROM a
UNION ALL SELECT 'silver', 'fact_games', count(*), max(day) FROM g
UNION ALL SELECT 'silver', 'player_valuations', count(*), max(day) FROM v
UNION ALL SELECT 'gold', 'player_valuation_trend', count(*), max(day) FROM v
UNION ALL SELECT 'gold', 'player_performance', count(DISTINCT (player_id, year(day))), NULL
          FROM a WHERE player_id IS NOT NULL AND day IS NOT NULL
UNION ALL SELECT 'gold', 'club_performance', count(DISTINCT (club_id, year(day))), NULL
          FROM (SELECT unnest([home_club_id, away_club_id]) AS club_id, day FROM g) WHERE COLUMNS(*) IS NOT NULL
