-- uses: silver_approved, usable_targets
SELECT r.record_id, r.ano, r.sigla_uf, r.id_municipio, r.rede, r.taxa_alfabetizacao,
    m.nome AS nome_municipio, m.populacao, m.sigla_uf = r.sigla_uf AS uf_matches, uf.nome AS nome_uf, uf.regiao,
    own.meta AS meta_municipio, state.meta AS meta_uf, country.meta AS meta_brasil
FROM silver_approved r
LEFT JOIN municipio m ON m.id_municipio = r.id_municipio
LEFT JOIN uf ON uf.sigla_uf = r.sigla_uf
LEFT JOIN usable_targets own ON own.level = 'municipio' AND own.ano = r.ano AND own.place = r.id_municipio
LEFT JOIN usable_targets state ON state.level = 'uf' AND state.ano = r.ano AND state.place = r.sigla_uf
LEFT JOIN usable_targets country ON country.level = 'brasil' AND country.ano = r.ano
