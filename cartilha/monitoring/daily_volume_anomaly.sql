WITH daily AS (
    SELECT source, timezone('UTC', _ingestion_timestamp)::DATE AS day, count(*) AS n FROM eventos_streaming GROUP BY ALL
), calendar AS (
    SELECT source, unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE
        AS ingestion_date
    FROM daily GROUP BY source
), compared AS (
    SELECT c.*, coalesce(n, 0) AS events,
        CASE WHEN count(*) OVER week_before = 7 THEN sum(coalesce(n, 0)) OVER week_before END AS recent
    FROM calendar c LEFT JOIN daily d ON d.source IS NOT DISTINCT FROM c.source AND d.day = ingestion_date
    WINDOW week_before AS (PARTITION BY c.source ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT source, ingestion_date, events, recent / 7 AS recent_mean,
    CASE WHEN recent IS NULL THEN 'warmup' WHEN events * 10 < recent THEN 'drop'
        WHEN events * 70 > recent * 13 THEN 'rise'
        ELSE 'normal' END AS status
FROM compared
