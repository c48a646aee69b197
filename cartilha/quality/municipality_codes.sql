SELECT table_name, ano, repeat('0', 7 - length(id_municipio)) || id_municipio AS id_municipio
FROM (
    SELECT 'avaliacao_alfabetizacao' AS table_name, ano::BIGINT AS ano, id_municipio FROM avaliacao_alfabetizacao
    UNION ALL SELECT 'eventos_streaming', ano, id_municipio FROM eventos_streaming
    UNION ALL SELECT 'meta_municipio', ano, id_municipio FROM meta_municipio
    UNION ALL SELECT 'censo_escolar', ano, id_municipio FROM censo_escolar
    UNION ALL SELECT 'municipio', NULL, id_municipio FROM municipio
) WHERE id_municipio IS NOT NULL
