-- Every value of the two measurement sources as text, with its row's source.
SELECT 'avaliacao_alfabetizacao' AS table_name, 'batch_inep' AS producer, column_name, value
FROM (SELECT COLUMNS(['ano', 'sigla_uf', 'id_municipio', 'rede'])::VARCHAR FROM avaliacao_alfabetizacao)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'eventos_streaming', producer, column_name, value
FROM (SELECT source AS producer, COLUMNS('^[^_]')::VARCHAR FROM eventos_streaming)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (producer))))
