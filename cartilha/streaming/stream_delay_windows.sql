-- uses: event_delays
SELECT to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(event_time))))) AS window_start,
    source, count(*) AS events, count(*) FILTER (event_time > _ingestion_timestamp) AS early_events,
    count(*) FILTER (delay > 900) AS late_events, avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds, late_events > 0 AS sla_breached
FROM event_delays GROUP BY window_start, source
