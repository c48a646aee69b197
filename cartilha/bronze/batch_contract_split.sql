-- uses: assessment_lines
WITH judged AS (
    SELECT file_name, line_no, payload,
        CASE rate_unit WHEN 'percent' THEN taxa_alfabetizacao / 100 ELSE taxa_alfabetizacao END AS fraction,
        CASE
            WHEN len(fields) != 6 THEN 'field_count'
            WHEN ano IS NULL OR ano NOT BETWEEN 2000 AND 2100 THEN 'ano'
            WHEN sigla_uf IS NULL OR upper(trim(sigla_uf, ' ')) NOT IN (SELECT sigla_uf FROM uf) THEN 'sigla_uf'
            WHEN NOT regexp_full_match(id_municipio, '[0-9]{1,7}') THEN 'id_municipio'
            WHEN rede IS NULL OR rede NOT IN (0, 2, 3, 5) THEN 'rede'
            WHEN fields[5] IS NOT NULL AND media_portugues IS NULL THEN 'media_portugues'
            WHEN rate_unit IS NULL OR rate_unit NOT IN ('fraction', 'percent') THEN 'rate_unit'
            WHEN fields[6] IS NOT NULL AND (fraction IS NULL OR fraction NOT BETWEEN 0 AND 1) THEN 'taxa_alfabetizacao'
        END AS rejection_reason
    FROM assessment_lines WHERE is_latest
)
SELECT * EXCLUDE (fraction), CASE WHEN rejection_reason IS NULL THEN fraction END AS taxa_alfabetizacao FROM judged
