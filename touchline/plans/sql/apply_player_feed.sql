WITH seeded AS (
    SELECT player_id, current_club_id, position, market_value_in_eur FROM players_day2 WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY market_value_in_eur DESC NULLS LAST,
                               current_club_id DESC NULLS LAST, position DESC NULLS LAST) = 1
), parsed AS (
    SELECT arrived_at, row_number() OVER (ORDER BY arrived_at, file_path, line) AS recency, cell['position'] AS label,
           map(header, [TRY_CAST(regexp_extract(text, '^ *([+-]?\d{1,18})(\.0)? *$', 1) AS BIGINT)
                        FOR text IN list_resize(fields, len(header))]) AS ints
    FROM @delivered_records JOIN landing_files USING (file_path, table_name)
    WHERE table_name = 'players' AND NOT is_rejected
), delivered AS (
    SELECT ints['player_id'] AS player_id, arg_max(ints['current_club_id'], recency) AS last_club,
           arg_max(null_if_missing(label), recency) AS last_position,
           arg_max(ints['market_value_in_eur'], recency) AS last_value,
           count(*) AS accepted, max(arrived_at) AS last_arrival
    FROM parsed WHERE ints['player_id'] IS NOT NULL GROUP BY ALL
)
SELECT player_id, coalesce(last_club, current_club_id) AS current_club_id, coalesce(last_position, position) AS position,
       coalesce(last_value, market_value_in_eur) AS market_value_in_eur, coalesce(accepted, 0) AS records, last_arrival
FROM seeded FULL JOIN delivered USING (player_id)
