-- uses: bronze_batch_assessments
WITH rates AS (
    SELECT _source_file AS file_name, rate_unit, taxa_alfabetizacao AS rate,
        CASE rate_unit WHEN 'fraction' THEN 1 WHEN 'percent' THEN 100 END AS top
    FROM bronze_batch_assessments WHERE taxa_alfabetizacao IS NOT NULL
)
SELECT file_name, rate_unit, count(*) AS rates, count(*) FILTER (rate > 1) AS above_one,
    CASE WHEN top IS NOT NULL THEN count(*) FILTER (rate NOT BETWEEN 0 AND top) END AS out_of_range,
    avg(rate) FILTER (rate BETWEEN 0 AND top) / top AS mean_fraction,
    CASE top WHEN 1 THEN above_one > count(*) / 2 WHEN 100 THEN above_one = 0 ELSE true END AS suspect
FROM rates GROUP BY file_name, rate_unit, top
