-- uses: distinct_attempts
SELECT run_id,
    CASE
        WHEN bool_or(is_latest AND a.status = 'FAILED') THEN 'FAILED'
        WHEN bool_and(a.status = 'SUCCESS') FILTER (is_latest) AND bool_or(task_name = 'monitoring') THEN 'SUCCESS'
        ELSE 'INCOMPLETE'
    END AS status,
    min(a.started_at) AS started_at, max(a.finished_at) AS finished_at,
    (epoch_us(max(a.finished_at)) - epoch_us(min(a.started_at))) / 1e6 AS duration_seconds,
    coalesce(sum(duration), 0) AS task_seconds, count(DISTINCT task_name) AS tasks, count(*) - tasks AS retries,
    coalesce(sum(a.rows_read) FILTER (ingests), 0)::BIGINT AS rows_read,
    coalesce(sum(a.rows_written) FILTER (ingests), 0)::BIGINT AS rows_written,
    coalesce(sum(a.rows_rejected) FILTER (ingests), 0)::BIGINT AS rows_rejected,
    CASE WHEN sum(a.rows_read) FILTER (ingests) > 0
        THEN coalesce(sum(a.rows_rejected) FILTER (ingests), 0) / sum(a.rows_read) FILTER (ingests) END
            AS rejection_rate,
    max(a.max_event_time) FILTER (is_latest) AS max_event_time
FROM (SELECT *, is_latest AND task_name IN ('bronze_batch', 'bronze_streaming') AS ingests FROM distinct_attempts) a
WHERE task_name NOT LIKE 'monitor:%' GROUP BY run_id
