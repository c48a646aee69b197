-- uses: canonical_bronze_rows
WITH candidates (candidate, parts) AS (VALUES ('municipality', 2), ('network', 3), ('state', 4), ('file', 5)),
keys AS (
    SELECT parts, count(*) AS size, count(DISTINCT (raw_score, taxa_alfabetizacao)) AS variants
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS parts FROM canonical_bronze_rows
        WHERE table_name = 'avaliacao_alfabetizacao')
    GROUP BY parts, [ano::VARCHAR, id_municipio, rede::VARCHAR, sigla_uf, _source_file][:parts]
)
SELECT candidate, count(size) AS key_count, count(*) FILTER (size > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(sum(size), 0)::BIGINT - key_count AS surplus_rows,
    coalesce(max(size), 0) AS max_rows_per_key, repeated_keys = 0 AS is_unique
FROM candidates LEFT JOIN keys USING (parts) GROUP BY candidate
