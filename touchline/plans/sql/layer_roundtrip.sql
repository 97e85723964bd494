SELECT *, TIMESTAMP '2026-05-08' AS _ingested_at, 'games.parquet' AS _source_file FROM games
