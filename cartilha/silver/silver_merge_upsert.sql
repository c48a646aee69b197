-- uses: records_per_load, silver_measurements
WITH actions AS (
    SELECT record_id, CASE
        WHEN bool_and(load = 'new') THEN 'inserted'
        WHEN bool_and(load = 'old') THEN 'untouched'
        WHEN count(DISTINCT (ano, sigla_uf, id_municipio, rede, media_portugues, taxa_alfabetizacao,
            event_id, event_time, source, schema_version)) = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS action
    FROM records_per_load WHERE load IN ('old', 'new') GROUP BY record_id
)
SELECT * FROM silver_measurements JOIN actions USING (record_id)
