-- uses: records_per_load
WITH faults AS (
    SELECT *, list_filter([
        CASE WHEN ano BETWEEN 2000 AND 2100 THEN NULL ELSE 'ano' END,
        CASE WHEN sigla_uf IN (SELECT sigla_uf FROM uf) THEN NULL ELSE 'sigla_uf' END,
        CASE WHEN regexp_full_match(id_municipio, '[0-9]{7}') THEN NULL ELSE 'id_municipio' END,
        CASE WHEN rede IN (0, 2, 3, 5) THEN NULL ELSE 'rede' END,
        CASE WHEN taxa_alfabetizacao NOT BETWEEN 0 AND 1 THEN 'taxa_alfabetizacao' END,
        CASE WHEN source IS NULL THEN 'source' END,
        CASE WHEN schema_version IS NULL THEN 'schema_version' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM records_per_load
)
SELECT *, CASE
    WHEN len(reasons) = 0 THEN 'approved'
    WHEN reasons = ['id_municipio'] AND id_municipio IS NULL AND source = 'batch_inep' THEN 'state_total'
    ELSE 'quarantine'
END AS route
FROM faults
