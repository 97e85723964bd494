WITH missing AS (
    SELECT f.file_path, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM landing_files f JOIN @required_columns USING (table_name)
    LEFT JOIN (SELECT * FROM @delivered_lines WHERE line = 1) h ON h.file_path = f.file_path
    WHERE list_contains(fields, column_name) IS NOT true
    GROUP BY ALL
)
SELECT file_path, table_name, names IS NULL AS passed, coalesce(names, '') AS missing_columns
FROM landing_files LEFT JOIN missing USING (file_path)
