WITH compared AS (
    SELECT *, CASE content = lag(content) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id)
        WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'new' END AS status
    FROM raw_files
)
SELECT file_id, file_name, sha256(content) AS content_hash, strlen(content) AS size_bytes, status,
    (count(*) FILTER (status != 'unchanged') OVER (PARTITION BY file_name ORDER BY delivered_at, file_id))::INTEGER
        AS version,
    first_value(file_id) OVER (PARTITION BY content ORDER BY delivered_at, file_id) AS first_file_id
FROM compared
