WITH contents AS (
    SELECT table_name, min(file_path) AS file_path, count(*) AS files, max(arrived_at) AS arrived_at
    FROM landing_files GROUP BY table_name, content
), counts AS (
    SELECT file_path, count(*) FILTER (NOT is_rejected) AS loaded, count(*) FILTER (is_rejected) AS rejected
    FROM @delivered_records GROUP BY ALL
)
SELECT table_name, sum(files)::BIGINT AS files_seen, count(*) AS files_loaded,
       coalesce(sum(loaded), 0)::BIGINT AS records_loaded, coalesce(sum(rejected), 0)::BIGINT AS records_rejected,
       max(arrived_at) AS last_arrival
FROM contents LEFT JOIN counts USING (file_path)
GROUP BY ALL
