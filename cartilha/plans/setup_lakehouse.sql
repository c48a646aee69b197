WITH described AS (
    SELECT 'run_metrics' AS table_name, *, row_number() OVER () AS ordinal,
        (SELECT count(*) FROM run_metrics) AS table_rows
    FROM (DESCRIBE run_metrics)
    UNION ALL
    SELECT 'quarantine_records', *, row_number() OVER (), (SELECT count(*) FROM quarantine_records)
    FROM (DESCRIBE quarantine_records)
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE 'timestamp' END AS data_type,
    table_rows
FROM described WHERE column_name != 'correction'
