-- uses: silver_approved
SELECT ano, id_municipio, avg(taxa_alfabetizacao) AS taxa_observada, count(*) AS quantidade_registros, meta,
    round(taxa_observada - meta, 10) AS gap, gap >= 0 AS meta_atingida
FROM silver_approved
LEFT JOIN (SELECT DISTINCT ano, id_municipio, meta FROM meta_municipio WHERE meta BETWEEN 0 AND 1)
    USING (ano, id_municipio)
WHERE rede = 0 GROUP BY ano, id_municipio, meta
