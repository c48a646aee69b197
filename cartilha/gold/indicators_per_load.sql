-- uses: judged_records
SELECT load, ano, sigla_uf, id_municipio, rede, rede_label, avg(taxa_alfabetizacao) AS taxa_alfabetizacao_media,
    avg(media_portugues) AS media_portugues, avg(alfabetizado::INTEGER) AS pct_registros_alfabetizados,
    count(*) AS quantidade_registros
FROM judged_records WHERE route = 'approved' GROUP BY ALL
