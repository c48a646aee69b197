-- uses: indicators_per_load
SELECT * EXCLUDE (load), CASE
    WHEN bool_and(load = 'all') OVER same_key THEN 'inserted'
    WHEN bool_and(load = 'old') OVER same_key THEN 'kept'
    ELSE 'updated'
END AS action
FROM indicators_per_load WHERE load IN ('old', 'all')
WINDOW same_key AS (PARTITION BY ano, id_municipio, rede)
QUALIFY row_number() OVER (same_key ORDER BY load = 'old', quantidade_registros DESC, sigla_uf) = 1
