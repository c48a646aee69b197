-- uses: indicators_per_load
SELECT ano, sigla_uf, id_municipio, rede,
    CASE WHEN o.load IS NULL THEN 'added' WHEN n.load IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.taxa_alfabetizacao_media AS old_rate, n.taxa_alfabetizacao_media AS new_rate,
    o.media_portugues AS old_score, n.media_portugues AS new_score,
    o.quantidade_registros AS old_records, n.quantidade_registros AS new_records
FROM (FROM indicators_per_load WHERE load = 'old') o
FULL JOIN (FROM indicators_per_load WHERE load = 'all') n USING (ano, sigla_uf, id_municipio, rede)
WHERE old_records IS DISTINCT FROM new_records
    OR coalesce(abs(old_rate - new_rate) > 1e-9, old_rate IS DISTINCT FROM new_rate)
    OR coalesce(abs(old_score - new_score) > 1e-9, old_score IS DISTINCT FROM new_score)
    OR abs(o.pct_registros_alfabetizados - n.pct_registros_alfabetizados) > 1e-9
