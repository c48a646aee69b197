-- uses: split_lines
WITH delivered AS (
    SELECT * FROM split_lines WHERE dataset = 'municipio' AND is_latest AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT coalesce(fields[1], m.id_municipio) AS id_municipio,
    CASE WHEN m.id_municipio IS NULL THEN 'added' WHEN line_no IS NULL THEN 'removed'
        WHEN fields[2] = sigla_uf THEN 'revised' ELSE 'moved' END AS change,
    list_filter([
        CASE WHEN fields[2] IS DISTINCT FROM sigla_uf THEN 'sigla_uf' END,
        CASE WHEN fields[3] IS DISTINCT FROM nome THEN 'nome' END,
        CASE WHEN integers[4] IS DISTINCT FROM populacao THEN 'populacao' END,
        CASE WHEN numbers[5] IS DISTINCT FROM renda_per_capita THEN 'renda_per_capita' END,
        CASE WHEN numbers[6] IS DISTINCT FROM pct_rural THEN 'pct_rural' END
    ], lambda name: name IS NOT NULL) AS changed_columns,
    sigla_uf AS old_sigla_uf, fields[2] AS new_sigla_uf, file_name AS source_file, line_no
FROM delivered FULL JOIN municipio m ON m.id_municipio = fields[1]
WHERE (change IN ('added', 'removed') OR len(changed_columns) > 0)
    AND EXISTS (FROM split_files WHERE dataset = 'municipio' AND is_latest AND header_line = agreed)
