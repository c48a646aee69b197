-- uses: canonical_bronze_rows
SELECT table_name, source, uf.sigla_uf, max(_ingestion_timestamp) AS last_ingested_at,
    max(event_time) FILTER (event_time <= _ingestion_timestamp) AS max_event_time,
    (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_ingested_at)) / 1e6 AS age_seconds,
    age_seconds > CASE table_name WHEN 'eventos_streaming' THEN 1 ELSE 90 END * 86400 AS stale
FROM canonical_bronze_rows r LEFT JOIN uf ON uf.sigla_uf = r.sigla_uf
WHERE _ingestion_timestamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY table_name, source, uf.sigla_uf
