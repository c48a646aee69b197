-- uses: distinct_attempts
WITH months AS (
    SELECT task_name, date_trunc('month', timezone('UTC', started_at))::DATE AS month_start, count(*) AS attempts,
        avg((status = 'SUCCESS')::INTEGER) AS success_rate,
        list(duration ORDER BY duration) FILTER (timed) AS durations,
        sum(duration) FILTER (timed) AS total_seconds, sum(coalesce(rows_read, 0)) FILTER (timed) AS rows_read
    FROM (SELECT *, status = 'SUCCESS' AND duration > 0 AS timed FROM distinct_attempts)
    WHERE task_name NOT LIKE 'monitor:%' GROUP BY ALL
)
SELECT task_name, month_start, attempts, success_rate, durations[(len(durations) * 50 + 99) // 100] AS p50_seconds,
    durations[(len(durations) * 95 + 99) // 100] AS p95_seconds, total_seconds,
    rows_read / total_seconds AS rows_per_second,
    total_seconds / sum(total_seconds) OVER (PARTITION BY month_start) AS time_share
FROM months
