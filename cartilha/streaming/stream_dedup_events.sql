-- uses: accepted_messages
SELECT event_id, event_time, schema_version, ano, sigla_uf, id_municipio, rede, taxa_alfabetizacao, source,
    message_id, arrived_at AS _ingestion_timestamp
FROM accepted_messages ANTI JOIN eventos_streaming USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, message_id) = 1
