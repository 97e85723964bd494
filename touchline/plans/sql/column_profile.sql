SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, count(*) FILTER (strip(value) = '') AS blank_count,
       count(*) FILTER (strip(value) <> value) AS padded_count, min(size) AS min_value, max(size) AS max_value
FROM (SELECT *, CASE WHEN is_integer THEN value::BIGINT ELSE length(value) END AS size FROM @source_cells)
GROUP BY ALL
