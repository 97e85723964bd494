WITH checks AS (
    SELECT *, 'results.' || table_name || CASE check_type
                  WHEN 'not_null' THEN '_null_checks.' || column_name WHEN 'range' THEN '_range_checks.' || column_name
                  WHEN 'referential' THEN '_referential_integrity' ELSE '_duplicates' END AS section,
           CASE check_type WHEN 'not_null' THEN 'null' WHEN 'range' THEN 'failed'
                           WHEN 'referential' THEN 'orphaned' ELSE 'duplicate' END AS counted
    FROM @dq_suite
)
SELECT section || '.passed' AS path, passed::VARCHAR AS value FROM checks
UNION ALL SELECT section || '.' || counted || '_count', violation_count::VARCHAR FROM checks
UNION ALL SELECT section || '.total_rows', total_rows::VARCHAR FROM checks
UNION ALL SELECT 'summary.total_checks', count(*)::VARCHAR FROM checks
UNION ALL SELECT 'summary.passed', count(*)::VARCHAR FROM checks WHERE passed
UNION ALL SELECT 'summary.failed', count(*)::VARCHAR FROM checks WHERE NOT passed
