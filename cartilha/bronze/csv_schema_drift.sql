-- uses: split_files
WITH headers AS (
    SELECT file_id, dataset, string_split(agreed, ',') AS wanted, string_split(header_line, ',') AS found,
        CASE WHEN header_line = '' THEN 'no_header'
            WHEN header_line LIKE '%;%' AND header_line NOT LIKE '%,%' THEN 'delimiter' END AS fault
    FROM split_files WHERE agreed IS NOT NULL
), expected AS (
    SELECT file_id, dataset, unnest(wanted) AS column_name, generate_subscripts(wanted, 1)::INTEGER AS expected_position
    FROM headers WHERE fault IS NULL
), observed AS (
    SELECT file_id, dataset, unnest(found) AS column_name, generate_subscripts(found, 1)::INTEGER AS place
    FROM headers WHERE fault IS NULL
)
SELECT file_id, dataset,
    CASE WHEN count(place) = 0 THEN 'missing' WHEN expected_position IS NULL THEN 'extra'
        WHEN count(place) > 1 THEN 'repeated' WHEN min(place) != expected_position THEN 'moved' END AS finding,
    column_name, expected_position, min(place) AS observed_position
FROM expected FULL JOIN observed USING (file_id, dataset, column_name)
GROUP BY file_id, dataset, column_name, expected_position HAVING finding IS NOT NULL
UNION ALL
SELECT file_id, dataset, fault, NULL, NULL, NULL FROM headers WHERE fault IS NOT NULL
