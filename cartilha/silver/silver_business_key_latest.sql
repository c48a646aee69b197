-- uses: judged_records
SELECT ano, id_municipio, rede, record_id, sigla_uf, source, taxa_alfabetizacao,
    CASE WHEN event_time < _ingestion_timestamp THEN event_time ELSE _ingestion_timestamp END AS measured_at,
    count(*) OVER (PARTITION BY ano, id_municipio, rede) - 1 AS superseded
FROM judged_records WHERE load = 'all' AND route = 'approved'
QUALIFY row_number() OVER (
    PARTITION BY ano, id_municipio, rede ORDER BY taxa_alfabetizacao IS NULL, measured_at DESC, record_id) = 1
