-- uses: canonical_bronze_rows
WITH problems AS (
    SELECT table_name, r.sigla_uf, m.sigla_uf AS registered_uf, id_municipio, CASE
        WHEN r.sigla_uf IS NULL OR r.sigla_uf = '' THEN 'missing'
        WHEN r.sigla_uf NOT IN (SELECT sigla_uf FROM uf) THEN 'unknown'
        WHEN m.sigla_uf != r.sigla_uf THEN 'mismatch'
    END AS problem
    FROM canonical_bronze_rows r LEFT JOIN municipio m USING (id_municipio)
)
SELECT table_name, sigla_uf, registered_uf, problem, count(*) AS row_count,
    count(DISTINCT id_municipio) AS municipalities
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
