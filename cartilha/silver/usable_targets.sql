SELECT DISTINCT * FROM (
    SELECT 'municipio' AS level, ano, id_municipio AS place, meta FROM meta_municipio
    UNION ALL SELECT 'uf', ano, sigla_uf, meta FROM meta_uf
    UNION ALL SELECT 'brasil', ano, NULL, meta FROM meta_brasil
) WHERE meta BETWEEN 0 AND 1
