-- uses: silver_measurements
WITH counts AS (
    SELECT (count(*) = 0)::BIGINT AS silver_not_empty,
        count(*) - count(record_id) AS record_id_not_null,
        count(*) - count(DISTINCT record_id) AS record_id_unique,
        count(*) FILTER (NOT regexp_full_match(sigla_uf, '[A-Z]{2}')) AS uf_format,
        count(*) FILTER (NOT regexp_full_match(id_municipio, '[0-9]{7}')) AS municipio_format,
        count(*) FILTER (rede NOT IN (0, 2, 3, 5)) AS rede_domain,
        count(*) FILTER (taxa_alfabetizacao NOT BETWEEN 0 AND 1) AS taxa_domain
    FROM silver_measurements
)
SELECT check_name, violations, violations = 0 AS passed, max(violations) OVER () = 0 AS gate_passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)
