WITH counted AS (
    SELECT ano, lpad(id_municipio, 7, '0') AS code, rede, event_id, event_time, taxa_alfabetizacao AS rate
    FROM eventos_streaming
    WHERE event_id IS NOT NULL AND ano BETWEEN 2000 AND 2100 AND regexp_full_match(id_municipio, '[0-9]{0,7}')
        AND rede IN (0, 2, 3, 5) AND rate BETWEEN 0 AND 1 AND event_time <= _ingestion_timestamp + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY ano, code, rede, event_id ORDER BY _ingestion_timestamp, event_time, rate) = 1
)
SELECT ano, code AS id_municipio, rede, count(*) AS events, avg(rate) AS mean_rate,
    max(event_time) AS latest_event_time,
    last(rate ORDER BY event_time, event_id) AS latest_rate
FROM counted GROUP BY ALL
