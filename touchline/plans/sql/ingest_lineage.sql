SELECT file_path AS _source_file, (SELECT max(arrived_at) FROM landing_files WHERE table_name = 'games') AS _ingested_at,
       count(*) AS row_count, min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM (
    SELECT file_path, TRY_CAST(regexp_extract(cell['game_id'], '^ *([+-]?\d{1,18})(\.0)? *$', 1) AS BIGINT) AS game_id
    FROM @delivered_records WHERE table_name = 'games' AND NOT is_rejected
)
GROUP BY ALL
