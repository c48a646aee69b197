WITH united AS (
    SELECT 'avaliacao_alfabetizacao' AS table_name, 'batch_inep' AS source, '1.0' AS schema_version, *
    FROM avaliacao_alfabetizacao
    UNION ALL BY NAME
    SELECT 'eventos_streaming' AS table_name, * FROM eventos_streaming
), normalised AS (
    SELECT * REPLACE (
        upper(trim(sigla_uf, ' ')) AS sigla_uf,
        repeat('0', 7 - length(id_municipio)) || id_municipio AS id_municipio)
    FROM united
)
SELECT * EXCLUDE (media_portugues),
    media_portugues AS raw_score,
    CASE WHEN isfinite(raw_score) THEN raw_score END AS media_portugues,
    CASE WHEN isfinite(raw_score) THEN raw_score >= 743 END AS alfabetizado,
    CASE rede WHEN 0 THEN 'total' WHEN 2 THEN 'estadual' WHEN 3 THEN 'municipal'
        WHEN 5 THEN 'privada' END AS rede_label,
    sha256(concat_ws('|', ano, sigla_uf, id_municipio, rede, source, coalesce(event_id, 'batch'))) AS record_id,
    _ingestion_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS is_new
FROM normalised
