WITH cells AS (
    SELECT table_name, file_path, unnest(header) AS column_name, unnest(fields) AS text
    FROM @delivered_records WHERE NOT is_rejected
    UNION ALL
    SELECT table_name, file_path, unnest(fields), NULL FROM @delivered_lines WHERE line = 1
), per_file AS (
    SELECT table_name, column_name, count(value) AS value_count,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '[+-]?\d{1,18}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM (SELECT *, trim(null_if_missing(text), ' ') AS value FROM cells)
    GROUP BY table_name, file_path, column_name
)
SELECT table_name, column_name, inferred_type, count(*) AS files, sum(value_count)::BIGINT AS value_count
FROM per_file
GROUP BY ALL
