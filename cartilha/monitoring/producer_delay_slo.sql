-- uses: event_delays
WITH first_deliveries AS (
    SELECT * FROM event_delays WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, event_id ORDER BY _ingestion_timestamp, event_time) = 1
), weeks AS (
    SELECT source, date_trunc('week', timezone('UTC', _ingestion_timestamp))::DATE AS week_start, count(*) AS events,
        list(delay ORDER BY delay) AS delays, count(*) FILTER (delay <= 900) AS on_time
    FROM first_deliveries GROUP BY ALL
)
SELECT source, week_start, events, delays[(events * 50 + 99) // 100] AS p50_seconds,
    delays[(events * 95 + 99) // 100] AS p95_seconds, delays[(events * 99 + 99) // 100] AS p99_seconds,
    on_time / events AS on_time_share, on_time * 100 >= events * 95 AS slo_met
FROM weeks
