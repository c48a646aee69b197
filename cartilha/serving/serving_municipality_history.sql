-- uses: yearly_rate_change
WITH series AS (
    SELECT id_municipio, list({'ano': ano, 'rede': rede, 'rate': rate} ORDER BY ano, rede) AS results,
        max(ano) FILTER (rede = 0) AS latest_ano, arg_max(rate, ano) FILTER (rede = 0) AS latest_rate
    FROM yearly_rate_change GROUP BY ALL
), goals AS (
    SELECT id_municipio, list({'ano': ano, 'meta': meta} ORDER BY ano) AS targets
    FROM (SELECT DISTINCT id_municipio, ano, meta FROM meta_municipio WHERE meta BETWEEN 0 AND 1) GROUP BY ALL
)
SELECT id_municipio, nome, sigla_uf, coalesce(results, []) AS results, coalesce(targets, []) AS targets,
    latest_ano, latest_rate
FROM municipio LEFT JOIN series USING (id_municipio) LEFT JOIN goals USING (id_municipio)
