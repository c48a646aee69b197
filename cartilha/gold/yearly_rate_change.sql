-- uses: silver_approved
WITH rates AS (
    SELECT id_municipio, rede, ano, avg(taxa_alfabetizacao) AS rate
    FROM silver_approved WHERE taxa_alfabetizacao IS NOT NULL GROUP BY ALL
)
SELECT r.*, p.ano AS previous_ano, p.rate AS previous_rate, round(r.rate - p.rate, 10) AS change,
    round((r.rate - p.rate) / (r.ano - p.ano), 10) AS change_per_year
FROM rates r ASOF LEFT JOIN rates p ON p.id_municipio = r.id_municipio AND p.rede = r.rede AND r.ano > p.ano
