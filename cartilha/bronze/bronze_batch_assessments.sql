-- uses: assessment_lines
SELECT ano, sigla_uf, id_municipio, rede, media_portugues, taxa_alfabetizacao, rate_unit,
    file_name AS _source_file, line_no, delivered_at AS _ingestion_timestamp
FROM assessment_lines WHERE is_latest
