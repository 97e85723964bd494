WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY table_name ORDER BY arrived_at) AS gap
    FROM landing_files
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY table_name ORDER BY arrived_at) AS run FROM gaps
)
SELECT table_name, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS files,
       sum(length(content))::BIGINT AS total_chars, max(gap) FILTER (gap > 3600000000) // 1000000 AS silence_seconds
FROM numbered
GROUP BY table_name, run
