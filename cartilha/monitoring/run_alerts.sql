-- uses: run_totals, audit_log_upsert
WITH tasks AS (SELECT * FROM audit_log_upsert WHERE task_name NOT LIKE 'monitor:%')
SELECT run_id, 'task_failed' AS rule, count(*)::DOUBLE AS value FROM tasks WHERE status = 'FAILED' GROUP BY run_id
UNION ALL
SELECT run_id, 'silver_empty', rows_written FROM run_totals
WHERE rows_written > 0
    AND run_id IN (SELECT run_id FROM tasks WHERE task_name = 'silver' AND status = 'SUCCESS' AND rows_written = 0)
UNION ALL
SELECT run_id, 'high_rejection', rejection_rate FROM run_totals WHERE rows_read > 0 AND rows_rejected * 20 > rows_read
UNION ALL (
    SELECT run_id, 'volume_drop', rows_read / avg(rows_read) OVER recent FROM run_totals
    WINDOW recent AS (ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 7 AND sum(rows_read) OVER recent > greatest(rows_read * 10, 0))
UNION ALL
SELECT run_id, 'event_delay', (epoch_us(finished_at) - epoch_us(max_event_time)) / 1e6 AS delay FROM tasks
WHERE task_name = 'bronze_streaming' AND delay > 900
UNION ALL
SELECT run_id, 'gold_not_updated', NULL FROM run_totals
WHERE run_id NOT IN (SELECT run_id FROM tasks WHERE task_name = 'gold' AND status = 'SUCCESS')
