SELECT 'dim_players' AS table_name, (SELECT count(*) FROM players) AS rows_in, count(*) AS rows_out,
       count(DISTINCT player_id) AS distinct_keys, count(*) - count(date_of_birth) AS null_dates
FROM @dim_players
UNION ALL
SELECT 'dim_clubs', (SELECT count(*) FROM clubs), count(*), count(DISTINCT club_id), 0 FROM @dim_clubs
UNION ALL
SELECT 'dim_competitions', (SELECT count(*) FROM competitions), count(*), count(DISTINCT competition_id), 0
FROM @dim_competitions
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM games), count(*), count(DISTINCT date), 0 FROM @dim_date
UNION ALL
SELECT 'fact_appearances', (SELECT count(*) FROM appearances), count(*), count(DISTINCT appearance_id),
       count(*) - count(date)
FROM @fact_appearances
UNION ALL
SELECT 'fact_games', (SELECT count(*) FROM games), count(*), count(DISTINCT game_id), count(*) - count(date)
FROM @fact_games
UNION ALL
SELECT 'player_valuations', (SELECT count(*) FROM player_valuations), count(*), count(DISTINCT player_id),
       count(*) - count(date)
FROM @silver_valuations
