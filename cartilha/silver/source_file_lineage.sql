-- uses: canonical_bronze_rows, judged_records
WITH files AS (SELECT table_name, _source_file, count(*) AS bronze_rows FROM canonical_bronze_rows GROUP BY ALL)
SELECT table_name, _source_file AS source_file, bronze_rows, count(record_id) AS silver_records,
    count(*) FILTER (route = 'approved') AS approved_records,
    count(DISTINCT (ano, sigla_uf, id_municipio, rede)) FILTER (route = 'approved') AS indicators
FROM files LEFT JOIN (FROM judged_records WHERE load = 'all') USING (table_name, _source_file)
GROUP BY ALL
