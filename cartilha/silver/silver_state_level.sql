-- uses: judged_records, silver_approved
WITH municipal AS (
    SELECT ano, sigla_uf, rede, count(taxa_alfabetizacao) AS rated, avg(taxa_alfabetizacao) AS municipal_mean
    FROM silver_approved WHERE source = 'batch_inep' GROUP BY ALL
)
SELECT record_id, ano, sigla_uf, rede, rede_label, media_portugues, taxa_alfabetizacao, alfabetizado,
    coalesce(rated, 0) AS municipal_records, municipal_mean,
    round(taxa_alfabetizacao - municipal_mean, 10) AS difference
FROM judged_records LEFT JOIN municipal USING (ano, sigla_uf, rede)
WHERE load = 'all' AND route = 'state_total'
