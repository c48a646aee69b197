-- uses: gold_municipality_indicator
SELECT ano, sigla_uf, id_municipio, rede, round(taxa_alfabetizacao_media, 10) AS rate,
    rank() OVER (PARTITION BY ano, rede ORDER BY rate DESC) AS national_rank,
    rank() OVER (PARTITION BY ano, rede, sigla_uf ORDER BY rate DESC) AS state_rank,
    count(*) OVER (PARTITION BY ano, rede) AS national_count,
    count(*) OVER (PARTITION BY ano, rede, sigla_uf) AS state_count
FROM gold_municipality_indicator WHERE taxa_alfabetizacao_media IS NOT NULL
