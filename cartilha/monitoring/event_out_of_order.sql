WITH compared AS (
    SELECT source, timezone('UTC', _ingestion_timestamp)::DATE AS ingestion_date,
        greatest(max(epoch_us(event_time)) OVER earlier_loads - epoch_us(event_time), 0) / 1e6 AS lateness
    FROM eventos_streaming WHERE event_time <= _ingestion_timestamp
    WINDOW earlier_loads AS (
        PARTITION BY source ORDER BY epoch_us(_ingestion_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source, ingestion_date, count(*) AS events, count(*) FILTER (lateness > 0) AS out_of_order,
    count(*) FILTER (lateness > 3600) AS over_one_hour, count(*) FILTER (lateness > 86400) AS over_one_day,
    max(lateness) AS max_lateness_seconds
FROM compared GROUP BY ALL
