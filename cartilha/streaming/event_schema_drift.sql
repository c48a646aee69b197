-- uses: json_objects
WITH agreed (field_name, agreed_type) AS (
    SELECT unnest(['ano', 'rede', 'taxa_alfabetizacao']), 'number'
    UNION ALL
    SELECT unnest(['event_id', 'event_time', 'schema_version', 'sigla_uf', 'id_municipio', 'source']), 'string'
), names AS (
    SELECT arrived_at, members, unnest(list_distinct(map_keys(members) || (SELECT list(field_name) FROM agreed)))
        AS field_name
    FROM streaming_landing JOIN json_objects ON json_text = payload
), typed AS (
    SELECT arrived_at, field_name,
        CASE json_type(members['schema_version'])
            WHEN 'VARCHAR' THEN members['schema_version'] ->> '$' END AS schema_version,
        CASE
            WHEN NOT map_contains(members, field_name) THEN 'absent'
            WHEN json_type(members[field_name]) = 'VARCHAR' THEN 'string'
            WHEN json_type(members[field_name]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(members[field_name])), 'null')
        END AS json_type
    FROM names
)
SELECT schema_version, field_name, json_type,
    CASE WHEN agreed_type IS NULL THEN 'extra' WHEN json_type IN ('absent', 'null') THEN 'missing'
        WHEN json_type = agreed_type THEN 'expected' ELSE 'wrong_type' END AS status,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM typed LEFT JOIN agreed USING (field_name) GROUP BY ALL
