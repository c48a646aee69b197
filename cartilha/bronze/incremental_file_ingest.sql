-- uses: assessment_lines
SELECT file_id, line_no, ano, sigla_uf, id_municipio, rede, media_portugues, taxa_alfabetizacao,
    timezone('UTC', delivered_at)::DATE AS load_date
FROM assessment_lines WHERE is_original
