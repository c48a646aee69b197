-- uses: raw_cells
SELECT table_name, producer AS source, column_name AS field_name, count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '' OR column_name = 'taxa_alfabetizacao' AND value LIKE '%nan') AS blank_count,
    1 - (null_count + blank_count) / row_count AS completeness, null_count = 0 AND blank_count = 0 AS passed
FROM raw_cells GROUP BY table_name, producer, column_name
