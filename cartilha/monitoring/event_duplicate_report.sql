SELECT event_id, count(*) AS copies,
    count(DISTINCT (event_time, schema_version, ano, sigla_uf, id_municipio, rede, taxa_alfabetizacao, source))
        AS variants,
    count(DISTINCT _source_file) AS files,
    min(_ingestion_timestamp) AS first_ingested_at, max(_ingestion_timestamp) AS last_ingested_at,
    CASE WHEN variants > 1 THEN 'conflict'
        WHEN first_ingested_at = last_ingested_at THEN 'repeat' ELSE 'resend' END AS kind
FROM eventos_streaming WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1
