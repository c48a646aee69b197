-- Every payload and correction that is one well-formed JSON object, as a map of its top-level members.
WITH texts AS (
    SELECT payload AS json_text FROM streaming_landing
    UNION SELECT payload FROM quarantine_records
    UNION SELECT correction FROM quarantine_records
    UNION SELECT unnest([payload, correction]) FROM quarantine_corrections
), objects AS MATERIALIZED (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not.
    SELECT json_text FROM texts
    WHERE json_valid(json_text) AND regexp_matches(json_text, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), last_members AS (
    SELECT json_text, it.key, arg_max_null(it.value, it.id) AS value
    FROM objects, json_each(json_text) it GROUP BY ALL
)
SELECT json_text, map_from_entries(coalesce(list((key, value)) FILTER (key IS NOT NULL), [])) AS members
FROM objects LEFT JOIN last_members USING (json_text) GROUP BY json_text
