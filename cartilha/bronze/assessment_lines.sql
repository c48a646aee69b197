-- uses: split_lines
SELECT *, try_cast(integers[1] AS INTEGER) AS ano, fields[2] AS sigla_uf, fields[3] AS id_municipio,
    try_cast(integers[4] AS INTEGER) AS rede, numbers[5] AS media_portugues, numbers[6] AS taxa_alfabetizacao
FROM split_lines WHERE dataset = 'avaliacao_alfabetizacao'
