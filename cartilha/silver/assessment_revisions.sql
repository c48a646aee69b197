-- uses: canonical_bronze_rows
WITH editions AS (
    SELECT * FROM canonical_bronze_rows WHERE table_name = 'avaliacao_alfabetizacao'
    QUALIFY row_number() OVER (
        PARTITION BY ano, sigla_uf, id_municipio, rede, _ingestion_timestamp
        ORDER BY taxa_alfabetizacao DESC NULLS LAST, raw_score DESC NULLS LAST, _source_file DESC) = 1
), compared AS (
    SELECT ano, sigla_uf, id_municipio, rede, _ingestion_timestamp AS revised_at, _source_file AS source_file,
        lag(_ingestion_timestamp) OVER history AS previous_at,
        lag(taxa_alfabetizacao) OVER history AS old_rate, taxa_alfabetizacao AS new_rate,
        lag(raw_score) OVER history AS old_score, raw_score AS new_score
    FROM editions
    WINDOW history AS (PARTITION BY ano, sigla_uf, id_municipio, rede ORDER BY _ingestion_timestamp)
)
SELECT * FROM compared
WHERE previous_at IS NOT NULL AND (old_rate IS DISTINCT FROM new_rate OR old_score IS DISTINCT FROM new_score)
