WITH listed AS (
    SELECT DISTINCT ano, id_municipio, meta FROM meta_municipio WHERE ano BETWEEN 2000 AND 2100
), sound AS (
    SELECT * FROM listed WHERE meta BETWEEN 0 AND 1
), years AS (
    SELECT unnest((SELECT list(DISTINCT ano) FROM listed)) AS ano, id_municipio, sigla_uf FROM municipio
)
SELECT y.ano::INTEGER AS ano, y.sigla_uf, count(*) AS registered, count(s.meta) AS usable,
    count(l.ano) - count(s.meta) AS unusable, count(*) - count(l.ano) AS absent,
    count(*) FILTER (s.meta < earlier.meta) AS lowered, avg(s.meta) AS mean_target, max(u.meta) AS state_target
FROM years y
LEFT JOIN listed l ON l.ano = y.ano AND l.id_municipio = y.id_municipio
LEFT JOIN sound s ON s.ano = y.ano AND s.id_municipio = y.id_municipio
ASOF LEFT JOIN sound earlier ON earlier.id_municipio = y.id_municipio AND y.ano > earlier.ano
LEFT JOIN meta_uf u ON u.ano = y.ano AND u.sigla_uf = y.sigla_uf AND u.meta BETWEEN 0 AND 1
GROUP BY y.ano, y.sigla_uf
