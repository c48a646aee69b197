-- uses: yearly_rate_change, census_municipality_profile
SELECT y.id_municipio, rede, ano, rate AS label, previous_rate,
    CASE WHEN populacao > 0 THEN ln(populacao) END AS log_population,
    CASE WHEN isfinite(renda_per_capita) THEN renda_per_capita END AS renda_per_capita,
    CASE WHEN isfinite(pct_rural) THEN pct_rural END AS pct_rural, pupils_per_teacher, library_share, internet_share,
    ('0x' || left(sha256(y.id_municipio), 1))::INTEGER % 4 AS fold,
    CASE fold WHEN 0 THEN 'test' ELSE 'train' END AS split
FROM yearly_rate_change y
LEFT JOIN municipio m ON m.id_municipio = y.id_municipio
ASOF LEFT JOIN census_municipality_profile c ON c.id_municipio = y.id_municipio AND y.ano >= c.census_ano
