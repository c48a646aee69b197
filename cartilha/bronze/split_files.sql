SELECT *, regexp_split_to_array(content, '\r?\n') AS lines, regexp_replace(lines[1], '^\x{FEFF}', '') AS header_line,
    CASE dataset
        WHEN 'avaliacao_alfabetizacao' THEN 'ano,sigla_uf,id_municipio,rede,media_portugues,taxa_alfabetizacao'
        WHEN 'uf' THEN 'sigla_uf,nome,regiao'
        WHEN 'municipio' THEN 'id_municipio,sigla_uf,nome,populacao,renda_per_capita,pct_rural'
        WHEN 'meta_brasil' THEN 'ano,meta'
        WHEN 'meta_uf' THEN 'ano,sigla_uf,meta'
        WHEN 'meta_municipio' THEN 'ano,sigla_uf,id_municipio,meta'
    END AS agreed,
    row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1 AS is_latest,
    row_number() OVER (PARTITION BY dataset, content ORDER BY delivered_at, file_id) = 1 AS is_original
FROM raw_files
