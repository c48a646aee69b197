-- uses: json_objects
-- Landed messages, and quarantined events with their correction applied, read and judged alike.
WITH messages AS (
    SELECT l.*, members FROM streaming_landing l LEFT JOIN json_objects ON json_text = payload
    UNION ALL BY NAME
    SELECT payload, correction, TIMESTAMPTZ '2026-07-08 00:00:00+00' AS arrived_at,
        CASE WHEN patch.members IS NOT NULL THEN map_concat(base.members, patch.members) END AS members
    FROM (SELECT DISTINCT payload, correction FROM quarantine_records
          WHERE task_name = 'bronze_streaming' AND correction IS NOT NULL)
    LEFT JOIN json_objects base ON base.json_text = payload
    LEFT JOIN json_objects patch ON patch.json_text = correction
), events AS (
    SELECT *, members['event_id'] ->> '$' AS event_id,
        try_cast(regexp_extract(members['event_time']::VARCHAR,
            '^"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?))"$', 1) AS TIMESTAMPTZ) AS event_time,
        members['schema_version'] ->> '$' AS schema_version,
        try_cast(regexp_extract(members['ano']::VARCHAR, '^-?\d+$') AS INTEGER) AS ano,
        members['sigla_uf'] ->> '$' AS sigla_uf,
        members['id_municipio'] ->> '$' AS id_municipio,
        try_cast(regexp_extract(members['rede']::VARCHAR, '^-?\d+$') AS INTEGER) AS rede,
        try_cast(regexp_extract(members['taxa_alfabetizacao']::VARCHAR, '^-?\d.*') AS DOUBLE) AS taxa_alfabetizacao,
        members['source'] ->> '$' AS source
    FROM messages
)
SELECT *, CASE
    WHEN members IS NULL THEN 'malformed'
    WHEN regexp_full_match(event_id, '[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}') IS NOT TRUE THEN 'event_id'
    WHEN (event_time <= arrived_at + INTERVAL 24 HOURS) IS NOT TRUE THEN 'event_time'
    WHEN schema_version IS DISTINCT FROM '1.0' THEN 'schema_version'
    WHEN (ano BETWEEN 2000 AND 2100) IS NOT TRUE THEN 'ano'
    WHEN (upper(trim(sigla_uf, ' ')) IN (SELECT sigla_uf FROM uf)) IS NOT TRUE THEN 'sigla_uf'
    WHEN regexp_full_match(id_municipio, '[0-9]{7}') IS NOT TRUE THEN 'id_municipio'
    WHEN (rede IN (0, 2, 3, 5)) IS NOT TRUE THEN 'rede'
    WHEN (taxa_alfabetizacao BETWEEN 0 AND 1) IS NOT TRUE THEN 'taxa_alfabetizacao'
    WHEN (trim(source, ' ') != '') IS NOT TRUE THEN 'source'
END AS rejection_reason
FROM events
