-- uses: quarantined_events
WITH rejected AS (
    SELECT event_id, count(*) AS rejections, min(ingestion_timestamp) AS first_rejected_at,
        first(rejection_reason ORDER BY ingestion_timestamp DESC, rejection_reason) AS last_reason
    FROM quarantined_events WHERE task_name = 'bronze_streaming' GROUP BY ALL
), followed AS (
    SELECT *, (SELECT min(_ingestion_timestamp) FROM eventos_streaming e
               WHERE e.event_id = r.event_id AND _ingestion_timestamp >= first_rejected_at) AS recovered_at
    FROM rejected r
)
SELECT *, CASE WHEN recovered_at IS NULL THEN 'open' ELSE 'recovered' END AS status,
    greatest(epoch_us(coalesce(recovered_at, TIMESTAMPTZ '2026-07-01 00:00:00+00')) - epoch_us(first_rejected_at), 0)
        / 1e6 AS waiting_seconds
FROM followed
