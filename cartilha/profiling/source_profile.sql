WITH described AS (
    SELECT 'avaliacao_alfabetizacao' AS table_name, * FROM (DESCRIBE avaliacao_alfabetizacao)
    UNION ALL SELECT 'eventos_streaming', * FROM (DESCRIBE eventos_streaming)
    UNION ALL SELECT 'municipio', * FROM (DESCRIBE municipio)
    UNION ALL SELECT 'meta_municipio', * FROM (DESCRIBE meta_municipio)
    UNION ALL SELECT 'censo_escolar', * FROM (DESCRIBE censo_escolar)
), cells AS (
    SELECT *, true AS present FROM (
        SELECT 'avaliacao_alfabetizacao' AS table_name, COLUMNS(*)::VARCHAR FROM avaliacao_alfabetizacao
        UNION ALL BY NAME SELECT 'eventos_streaming' AS table_name, COLUMNS(*)::VARCHAR FROM eventos_streaming
        UNION ALL BY NAME SELECT 'municipio' AS table_name, COLUMNS(*)::VARCHAR FROM municipio
        UNION ALL BY NAME SELECT 'meta_municipio' AS table_name, COLUMNS(*)::VARCHAR FROM meta_municipio
        UNION ALL BY NAME SELECT 'censo_escolar' AS table_name, COLUMNS(*)::VARCHAR FROM censo_escolar
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), typed AS (
    SELECT table_name, column_name, present,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
        CASE data_type WHEN 'string' THEN value END AS text,
        CASE data_type WHEN 'string' THEN NULL WHEN 'timestamp' THEN epoch_us(try_cast(value AS TIMESTAMPTZ)) / 1e6
            WHEN 'boolean' THEN (value = 'true')::INTEGER ELSE try_cast(value AS DOUBLE) END AS number
    FROM described LEFT JOIN cells USING (table_name, column_name)
    WHERE NOT starts_with(column_name, '_')
)
SELECT table_name, column_name, data_type, count(present) AS row_count,
    row_count - count(text) - count(number) AS null_count,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
    min(text) AS min_text, max(text) AS max_text,
    min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM typed GROUP BY table_name, column_name, data_type
