-- uses: municipality_codes
SELECT * FROM (
    SELECT table_name, id_municipio, regexp_full_match(id_municipio, '[0-9]{7}') AS well_formed, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share, min(ano) AS first_ano, max(ano) AS last_ano
    FROM municipality_codes WHERE table_name != 'municipio' GROUP BY table_name, id_municipio
) ANTI JOIN municipio USING (id_municipio)
