-- uses: gold_municipality_indicator, canonical_bronze_rows
SELECT * EXCLUDE (is_new), is_new IS NOT NULL AS refreshed
FROM gold_municipality_indicator
LEFT JOIN (SELECT DISTINCT ano, sigla_uf, id_municipio, rede, is_new FROM canonical_bronze_rows WHERE is_new)
    USING (ano, sigla_uf, id_municipio, rede)
