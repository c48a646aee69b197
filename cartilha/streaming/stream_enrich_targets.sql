-- uses: accepted_messages, usable_targets
WITH wanted AS (
    SELECT message_id, ano, unnest([1, 2, 3]) AS preference, unnest(['municipio', 'uf', 'brasil']) AS level,
        unnest([id_municipio, state, NULL]) AS place
    FROM accepted_messages
), applicable AS (
    SELECT message_id, arg_min(meta, preference) AS meta, arg_min(w.level, preference) AS meta_level
    FROM wanted w JOIN usable_targets t ON t.level = w.level AND t.ano = w.ano AND t.place IS NOT DISTINCT FROM w.place
    GROUP BY message_id
)
SELECT message_id, ano, state AS sigla_uf, id_municipio, rede, taxa_alfabetizacao, m.nome AS nome_municipio, regiao,
    meta, meta_level, taxa_alfabetizacao < meta AS below_target
FROM accepted_messages
LEFT JOIN applicable USING (message_id) LEFT JOIN municipio m USING (id_municipio) LEFT JOIN uf ON uf.sigla_uf = state
