-- uses: judged_messages
SELECT message_id, event_id, event_time, schema_version, ano, sigla_uf, id_municipio, rede, taxa_alfabetizacao, source,
    arrived_at AS _ingestion_timestamp, file_name AS _source_file, sha256(payload) AS _payload_hash
FROM judged_messages WHERE message_id IS NOT NULL
