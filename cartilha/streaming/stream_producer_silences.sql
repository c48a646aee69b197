WITH gaps AS (
    SELECT source, _ingestion_timestamp AS silent_since, max(_ingestion_timestamp) OVER () AS stream_end,
        lead(_ingestion_timestamp) OVER (PARTITION BY source ORDER BY _ingestion_timestamp) AS resumed_at
    FROM eventos_streaming
)
SELECT source, silent_since, resumed_at,
    (epoch_us(coalesce(resumed_at, stream_end)) - epoch_us(silent_since)) / 1e6 AS silence_seconds
FROM gaps WHERE source IS NOT NULL AND silence_seconds > 6 * 3600
