-- uses: silver_approved
-- omits: updated_at
SELECT ano, sigla_uf, rede, rede_label, avg(taxa_alfabetizacao) AS taxa_alfabetizacao_media,
    count(DISTINCT id_municipio) AS municipios_cobertos
FROM silver_approved GROUP BY ALL
