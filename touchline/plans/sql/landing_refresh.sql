WITH measures (table_name, column_name) AS (
    SELECT 'appearances', unnest(['goals', 'assists', 'minutes_played', 'yellow_cards', 'red_cards'])
    UNION ALL SELECT 'games', unnest(['home_club_goals', 'away_club_goals'])
    UNION ALL SELECT 'player_valuations', 'market_value_in_eur'
), cells AS (
    SELECT table_name, file_path, line, column_name, data_type, null_if_missing(raw) AS text,
           TRY_CAST(regexp_extract(strip(raw), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) + 0 AS number
    FROM (SELECT *, cell[column_name] AS raw
          FROM @delivered_records JOIN information_schema.columns USING (table_name) WHERE NOT is_rejected)
), records AS (
    SELECT table_name, file_path, line,
           list(if(data_type = 'BIGINT', number::VARCHAR, text) ORDER BY column_name) AS content
    FROM cells GROUP BY ALL
), marked AS (
    SELECT file_path, line, row_number() OVER (PARTITION BY table_name, content) = 1 AS kept FROM records
)
SELECT table_name, column_name, count(line) AS bronze_rows, count(text) - count(number) AS unparsed,
       count(*) FILTER (kept) AS silver_rows,
       coalesce(sum(if(table_name = 'player_valuations', number, trunc(number))) FILTER (kept), 0) AS total
FROM measures LEFT JOIN (FROM cells JOIN marked USING (file_path, line)) USING (table_name, column_name)
GROUP BY ALL
