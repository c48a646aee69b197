SELECT *, greatest(epoch_us(_ingestion_timestamp) - epoch_us(event_time), 0) / 1e6 AS delay
FROM eventos_streaming WHERE event_time IS NOT NULL
