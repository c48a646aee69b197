-- uses: split_files, batch_contract_split
WITH files AS (
    SELECT file_name, declared_rows, len(list_filter(lines[2:], lambda line: line != '')) AS lines_found,
        header_line != agreed AS refused
    FROM split_files WHERE is_latest AND dataset = 'avaliacao_alfabetizacao'
)
SELECT file_name, declared_rows, lines_found, count(line_no) - count(rejection_reason) AS rows_accepted,
    count(rejection_reason) AS rows_rejected, lines_found - declared_rows AS difference,
    CASE WHEN refused THEN 'refused' WHEN difference IS NULL THEN 'undeclared' WHEN difference = 0 THEN 'ok'
        ELSE 'mismatch' END AS status
FROM files LEFT JOIN batch_contract_split USING (file_name) GROUP BY file_name, declared_rows, lines_found, refused
