SELECT event_id, event_time, _ingestion_timestamp, CASE
    WHEN event_id IS NULL OR event_time IS NULL THEN 'incomplete'
    WHEN _ingestion_timestamp > event_time + INTERVAL 24 HOURS THEN 'late'
    WHEN event_time > _ingestion_timestamp + INTERVAL 24 HOURS THEN 'future'
    ELSE 'kept'
END AS outcome
FROM eventos_streaming
QUALIFY outcome != 'kept' OR row_number()
    OVER (PARTITION BY outcome, event_id, event_time ORDER BY _ingestion_timestamp) = 1
