SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration, count(*) OVER same_task AS attempts,
    started_at = max(started_at) OVER same_task AS is_latest
FROM (SELECT DISTINCT * FROM run_metrics)
WINDOW same_task AS (PARTITION BY run_id, task_name)
