SELECT * EXCLUDE (is_new)
FROM (SELECT *, _ingestion_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS is_new FROM avaliacao_alfabetizacao)
WINDOW edition AS (PARTITION BY ano, nullif(upper(trim(sigla_uf, ' ')), ''))
QUALIFY is_new = (count(*) FILTER (is_new) OVER edition * 10 >= count(*) FILTER (NOT is_new) OVER edition * 7)
