-- uses: judged_records
SELECT ano, sigla_uf, id_municipio, rede, rede_label, media_portugues, taxa_alfabetizacao, alfabetizado,
    event_id, event_time, source, schema_version, record_id, '1.0' AS alfabetizacao_rule_version
FROM judged_records WHERE load = 'all' AND route = 'approved'
