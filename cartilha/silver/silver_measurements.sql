-- uses: records_per_load
-- omits: processed_at
SELECT ano, sigla_uf, id_municipio, rede, rede_label, media_portugues, taxa_alfabetizacao, alfabetizado,
    event_id, event_time, source, schema_version, record_id
FROM records_per_load WHERE load = 'all'
