-- Every non-blank CSV record of every delivered file; line 1 is the header.
WITH files AS (
    SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM landing_files
), lines AS (
    SELECT file_path, table_name, unnest(records) AS record, generate_subscripts(records, 1) AS line FROM files
)
SELECT file_path, table_name, line,
       [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM lines
