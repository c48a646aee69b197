-- uses: split_files
WITH numbered AS (
    SELECT * EXCLUDE (content, lines), unnest(lines) AS payload, generate_subscripts(lines, 1) AS line_no
    FROM split_files WHERE header_line = agreed
), tokens AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || payload, ',(?:"(?:[^"]|"")*"?)?[^,]*'),
        lambda field: regexp_extract(field, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', ['quoted', 'plain'])) AS parts
    FROM numbered WHERE line_no > 1 AND payload != ''
), texts AS (
    SELECT *, list_transform(parts, lambda it: nullif(replace(it.quoted, '""', '"') || it.plain, '')) AS fields
    FROM tokens
)
SELECT *,
    list_transform(fields, lambda it: try_cast(regexp_extract(it, '^-?[0-9]+$') AS BIGINT)) AS integers,
    list_transform(fields, lambda it: try_cast(regexp_extract(it, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS numbers
FROM texts
