-- uses: gold_municipality_indicator, census_municipality_profile
SELECT g.ano, g.sigla_uf, g.id_municipio, rede, taxa_alfabetizacao_media, regiao,
    populacao, renda_per_capita, pct_rural, census_ano, schools, pupils_per_teacher, library_share, internet_share
FROM gold_municipality_indicator g
LEFT JOIN uf ON uf.sigla_uf = g.sigla_uf
LEFT JOIN municipio m ON m.id_municipio = g.id_municipio
ASOF LEFT JOIN census_municipality_profile c ON c.id_municipio = g.id_municipio AND g.ano >= c.census_ano
