-- uses: municipality_codes
SELECT table_name, id_municipio, count(*) AS row_count
FROM municipality_codes WHERE sha256(id_municipio) LIKE '0%' GROUP BY ALL
