-- uses: split_files, split_lines
WITH tables (dataset, width) AS (
    VALUES ('uf', 3), ('municipio', 6), ('meta_brasil', 2), ('meta_uf', 3), ('meta_municipio', 4)
), files AS (
    SELECT dataset, width, count(*) FILTER (header_line = agreed) AS loaded,
        count(*) FILTER (header_line != agreed) AS refused
    FROM tables LEFT JOIN (FROM split_files WHERE is_latest) USING (dataset) GROUP BY ALL
), cells AS (
    SELECT dataset, CASE dataset
        WHEN 'uf' THEN list_count(fields[:3])
        WHEN 'municipio' THEN list_count(fields[:3]) + list_count([integers[4], numbers[5], numbers[6]])
        WHEN 'meta_brasil' THEN list_count([integers[1], numbers[2]])
        WHEN 'meta_uf' THEN list_count([fields[2]]) + list_count([integers[1], numbers[3]])
        WHEN 'meta_municipio' THEN list_count([fields[2], fields[3]]) + list_count([integers[1], numbers[4]])
    END AS filled
    FROM split_lines WHERE is_latest
)
SELECT dataset AS table_name, CASE WHEN loaded > 0 THEN 'SUCCESS' ELSE 'NOT_AVAILABLE' END AS status,
    loaded AS files_loaded, refused AS files_refused, count(filled) AS rows_loaded,
    coalesce(sum(width - filled), 0)::BIGINT AS null_cells
FROM files LEFT JOIN cells USING (dataset) GROUP BY ALL
