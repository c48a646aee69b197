-- uses: assessment_lines, batch_contract_split, stream_dedup_events
WITH batch AS (
    SELECT * FROM avaliacao_alfabetizacao
    UNION ALL
    SELECT ano, sigla_uf, id_municipio, rede, media_portugues, judged.taxa_alfabetizacao, file_name, delivered_at
    FROM assessment_lines JOIN batch_contract_split judged USING (file_name, line_no)
    WHERE is_latest AND rejection_reason IS NULL
), enlarged AS (
    SELECT * REPLACE (
        upper(trim(sigla_uf, ' ')) AS sigla_uf, repeat('0', 7 - length(id_municipio)) || id_municipio AS id_municipio)
    FROM (
        SELECT 'batch_inep' AS source, '1.0' AS schema_version, * FROM batch
        UNION ALL BY NAME SELECT * FROM eventos_streaming
        UNION ALL BY NAME SELECT added.*, file_name AS _source_file
        FROM stream_dedup_events added JOIN streaming_landing USING (message_id)
    )
), winners AS (
    SELECT * FROM enlarged
    QUALIFY row_number() OVER (
        PARTITION BY concat_ws('|', ano, sigla_uf, id_municipio, rede, source, coalesce(event_id, 'batch'))
        ORDER BY _ingestion_timestamp DESC, taxa_alfabetizacao DESC NULLS LAST, media_portugues DESC NULLS LAST,
            event_time DESC NULLS LAST, schema_version DESC NULLS LAST, _source_file DESC) = 1
), sound AS (
    SELECT * FROM winners
    WHERE ano BETWEEN 2000 AND 2100 AND sigla_uf IN (SELECT sigla_uf FROM uf)
        AND regexp_full_match(id_municipio, '[0-9]{7}') AND rede IN (0, 2, 3, 5)
        AND coalesce(taxa_alfabetizacao, 0) BETWEEN 0 AND 1 AND source IS NOT NULL AND schema_version IS NOT NULL
), gate AS (
    SELECT count(*) > 0 AND count(m.id_municipio) / count(*) >= 0.98
        AND count(DISTINCT m.id_municipio) / (SELECT count(*) FROM municipio) >= 0.9 AS passed
    FROM sound LEFT JOIN municipio m ON m.id_municipio = sound.id_municipio
)
SELECT ano, sigla_uf, rede,
    CASE rede WHEN 0 THEN 'total' WHEN 2 THEN 'estadual' WHEN 3 THEN 'municipal' ELSE 'privada' END AS rede_label,
    avg(taxa_alfabetizacao) AS taxa_alfabetizacao_media, count(DISTINCT id_municipio) AS municipios_cobertos
FROM sound WHERE (SELECT passed FROM gate) GROUP BY ALL
