-- uses: gold_target_vs_result, usable_targets
WITH members AS (
    SELECT r.*, unnest(['uf', 'brasil']) AS level, unnest([sigla_uf, NULL]) AS place
    FROM gold_target_vs_result r JOIN municipio USING (id_municipio) WHERE taxa_observada IS NOT NULL
), results AS (
    SELECT ano, level, place AS sigla_uf, count(*) AS municipios, count(meta) AS municipios_com_meta,
        count(*) FILTER (meta_atingida) AS municipios_na_meta, avg(taxa_observada) AS taxa_observada
    FROM members GROUP BY ALL
)
SELECT r.*, t.meta, round(taxa_observada - t.meta, 10) AS gap, gap >= 0 AS meta_atingida
FROM results r
LEFT JOIN usable_targets t ON t.level = r.level AND t.ano = r.ano AND t.place IS NOT DISTINCT FROM r.sigla_uf
