-- uses: yearly_rate_change
SELECT ano, rede, CASE WHEN regiao IS NULL THEN 'brasil' WHEN sigla_uf IS NULL THEN 'regiao' ELSE 'uf' END AS level,
    regiao, sigla_uf, count(*) AS municipios, avg(rate) AS mean_rate,
    sum(rate * populacao) FILTER (populacao > 0) / sum(populacao) FILTER (populacao > 0) AS weighted_rate,
    median(rate) AS median_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM yearly_rate_change JOIN municipio USING (id_municipio) JOIN uf USING (sigla_uf)
GROUP BY ano, rede, ROLLUP (regiao, sigla_uf)
