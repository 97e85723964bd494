SELECT player_id::VARCHAR AS player_id, parse_day(date) AS date, market_value_in_eur::DOUBLE AS market_value_in_eur,
       strip(current_club_name) AS current_club_name, current_club_id,
       strip(player_club_domestic_competition_id) AS player_club_domestic_competition_id,
       TIMESTAMP '2026-05-08' AS _ingested_at, 'player_valuations.parquet' AS _source_file
FROM (SELECT DISTINCT * FROM player_valuations)
