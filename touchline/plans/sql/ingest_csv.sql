WITH cells AS (
    SELECT file_path, line, unnest(header) AS heading, unnest(fields) AS text
    FROM @delivered_records WHERE table_name = 'players' AND NOT is_rejected
), typed AS (
    SELECT file_path, map(list(heading), list(null_if_missing(text))) AS words,
           map(list(heading), list(TRY_CAST(regexp_extract(text, '^ *([+-]?\d{1,18})(\.0)? *$', 1) AS BIGINT))) AS ints
    FROM cells GROUP BY file_path, line
)
SELECT ints['player_id'] AS player_id, words['name'] AS name, words['position'] AS position,
       ints['current_club_id'] AS current_club_id, words['country_of_birth'] AS country_of_birth,
       words['country_of_citizenship'] AS country_of_citizenship, words['date_of_birth'] AS date_of_birth,
       ints['market_value_in_eur'] AS market_value_in_eur, ints['height_in_cm'] AS height_in_cm, words['foot'] AS foot,
       words['current_club_name'] AS current_club_name,
       words['current_club_domestic_competition_id'] AS current_club_domestic_competition_id,
       TIMESTAMP '2026-05-08' AS _ingested_at, file_path AS _source_file
FROM typed
