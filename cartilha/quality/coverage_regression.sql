-- uses: silver_approved
WITH calendar AS (
    SELECT id_municipio, sigla_uf, unnest((SELECT range(min(ano), max(ano) + 1) FROM silver_approved))::INTEGER AS ano
    FROM municipio
), presence AS (
    SELECT sigla_uf, ano, seen IS NOT NULL AS is_covered,
        lag(seen IS NOT NULL) OVER (PARTITION BY id_municipio ORDER BY ano) AS was_covered
    FROM calendar LEFT JOIN (SELECT DISTINCT id_municipio, ano, true AS seen FROM silver_approved)
        USING (id_municipio, ano)
)
SELECT sigla_uf, ano, count(*) AS registered, count(*) FILTER (is_covered) AS covered, covered / registered AS coverage,
    sum(was_covered::INTEGER)::BIGINT AS previous_covered,
    sum((was_covered > is_covered)::INTEGER)::BIGINT AS lost,
    sum((was_covered < is_covered)::INTEGER)::BIGINT AS gained,
    covered < previous_covered AS regressed
FROM presence GROUP BY sigla_uf, ano
