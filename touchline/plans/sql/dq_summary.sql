SELECT count(*) AS total_checks, count(*) FILTER (passed) AS passed, count(*) FILTER (NOT passed) AS failed
FROM @dq_suite
