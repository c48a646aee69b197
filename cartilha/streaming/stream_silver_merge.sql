-- uses: accepted_messages, silver_measurements
WITH records AS (
    SELECT ano, state AS sigla_uf, id_municipio, rede,
        MAP {0: 'total', 2: 'estadual', 3: 'municipal', 5: 'privada'}[rede] AS rede_label,
        NULL::DOUBLE AS media_portugues, taxa_alfabetizacao, NULL::BOOLEAN AS alfabetizado,
        event_id, event_time, source, schema_version,
        sha256(concat_ws('|', ano, state, id_municipio, rede, source, event_id)) AS record_id, message_id
    FROM accepted_messages
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT *, CASE WHEN record_id IN (SELECT record_id FROM silver_measurements)
    THEN 'updated' ELSE 'inserted' END AS action
FROM records
