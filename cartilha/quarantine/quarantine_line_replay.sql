-- uses: json_objects, silver_approved
WITH quoted AS (
    -- Numbers are put in quotes, so that they keep their text as written.
    SELECT json_text, array_to_string(list_transform(
        regexp_extract_all(json_text, '(?s)"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|.'),
        lambda token: if(regexp_matches(token, '^-?\d'), '"' || token || '"', token)), '') AS spelled
    FROM json_objects WHERE json_text IN (SELECT unnest([payload, correction]) FROM quarantine_corrections)
), texts AS (
    SELECT json_text, map_from_entries(coalesce(list((key, text)) FILTER (key IS NOT NULL), [])) AS members
    FROM quoted LEFT JOIN (
        SELECT json_text, it.key, arg_max(coalesce(it.value ->> '$', ''), it.id) AS text
        FROM quoted, json_each(spelled) it GROUP BY ALL) USING (json_text)
    GROUP BY json_text
), split AS (
    SELECT c.*, task_name = 'bronze_batch' AS is_line, patch.members AS patch, record.members AS record,
        list_transform(list_transform(
            regexp_extract_all(',' || payload, ',(?:"(?:[^"]|"")*"?)?[^,]*'),
            lambda field: regexp_extract(field, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', ['quoted', 'plain'])),
            lambda it: replace(it.quoted, '""', '"') || it.plain) AS line,
        task_name IN ('bronze_batch', 'quality')
            AND EXISTS (FROM quarantine_records q WHERE q.task_name = c.task_name AND q.payload = c.payload) AS is_known
    FROM quarantine_corrections c
    LEFT JOIN texts record ON record.json_text = payload LEFT JOIN texts patch ON patch.json_text = correction
), typed AS (
    SELECT *, if(is_line, rate_unit, 'fraction') AS unit,
        list_transform(['ano', 'sigla_uf', 'id_municipio', 'rede', 'media_portugues', 'taxa_alfabetizacao'],
            lambda name, i: nullif(coalesce(patch[name], if(is_line, if(len(line) = 6, line[i], ''), record[name])), '')
        ) AS fields
    FROM split
), read AS (
    SELECT *, try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS INTEGER) AS ano, upper(trim(fields[2], ' ')) AS sigla_uf,
        lpad(fields[3], 7, '0') AS id_municipio, try_cast(regexp_extract(fields[4], '^-?[0-9]+$') AS INTEGER) AS rede,
        try_cast(regexp_extract(fields[5], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS score,
        try_cast(regexp_extract(fields[6], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) / if(unit = 'percent', 100, 1) AS rate
    FROM typed
), checked AS (
    SELECT *, sha256(concat_ws('|', ano, sigla_uf, id_municipio, rede, 'batch_inep', 'batch')) AS record_id,
        CASE
            WHEN ano IS NULL OR ano NOT BETWEEN 2000 AND 2100 THEN 'ano'
            WHEN sigla_uf IS NULL OR sigla_uf NOT IN (SELECT sigla_uf FROM uf) THEN 'sigla_uf'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{1,7}') THEN 'id_municipio'
            WHEN rede IS NULL OR rede NOT IN (0, 2, 3, 5) THEN 'rede'
            WHEN fields[5] IS NOT NULL AND score IS NULL THEN 'media_portugues'
            WHEN unit IS NULL OR unit NOT IN ('fraction', 'percent') THEN 'rate_unit'
            WHEN fields[6] IS NOT NULL AND (rate IS NULL OR rate NOT BETWEEN 0 AND 1) THEN 'taxa_alfabetizacao'
        END AS reason
    FROM read
), judged AS (
    SELECT *, CASE WHEN NOT is_known THEN 'unmatched' WHEN patch IS NULL THEN 'bad_correction'
        WHEN reason IS NOT NULL THEN 'rejected' END AS failure
    FROM checked
)
SELECT correction_id, failure AS outcome, if(failure = 'rejected', reason, NULL) AS rejection_reason
FROM judged WHERE failure IS NOT NULL
UNION ALL BY NAME
SELECT correction_id,
    if(record_id IN (SELECT record_id FROM silver_approved)
        OR correction_id > min(correction_id) OVER (PARTITION BY record_id)
        OR correction_id > min(correction_id) OVER (PARTITION BY payload), 'duplicate', 'replayed') AS outcome,
    record_id, ano, sigla_uf, id_municipio, rede, if(isfinite(score), score, NULL) AS media_portugues,
    rate AS taxa_alfabetizacao
FROM judged WHERE failure IS NULL
