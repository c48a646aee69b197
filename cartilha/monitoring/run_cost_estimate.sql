-- uses: run_totals, distinct_attempts
SELECT run_id, status, started_at, rows_read, task_seconds / 3600 AS cost,
    (
        SELECT coalesce(sum(duration), 0) / 3600 FROM distinct_attempts a
        WHERE a.run_id = r.run_id AND task_name NOT LIKE 'monitor:%' AND NOT (is_latest AND a.status = 'SUCCESS')
    ) AS wasted_cost,
    CASE WHEN rows_read > 0 THEN task_seconds / 3600 / rows_read * 1e6 END AS cost_per_million_rows
FROM run_totals r
