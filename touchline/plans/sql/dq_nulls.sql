SELECT table_name, 'not_null' AS check_type, column_name, count(*) = count(value) AS passed,
       count(*) - count(value) AS violation_count, count(*) AS total_rows
FROM @source_cells JOIN @required_columns USING (table_name, column_name)
GROUP BY ALL
