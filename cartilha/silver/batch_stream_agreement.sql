-- uses: silver_approved
WITH sides AS (
    SELECT ano, id_municipio, rede, source = 'batch_inep' AS is_batch, count(*) AS n, avg(taxa_alfabetizacao) AS rate
    FROM silver_approved WHERE taxa_alfabetizacao IS NOT NULL GROUP BY ALL
)
SELECT ano, id_municipio, rede, coalesce(b.n, 0) AS batch_records, coalesce(s.n, 0) AS stream_records,
    b.rate AS batch_rate, s.rate AS stream_rate, round(s.rate - b.rate, 10) AS difference,
    CASE WHEN s.n IS NULL THEN 'batch_only' WHEN b.n IS NULL THEN 'stream_only'
        WHEN difference BETWEEN -0.05 AND 0.05 THEN 'agree' ELSE 'disagree' END AS status
FROM (FROM sides WHERE is_batch) b FULL JOIN (FROM sides WHERE NOT is_batch) s USING (ano, id_municipio, rede)
