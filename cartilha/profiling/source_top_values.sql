-- uses: raw_cells
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value NULLS FIRST)::INTEGER
        AS position,
    value, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM raw_cells WHERE column_name NOT IN ('event_id', 'event_time', 'taxa_alfabetizacao')
GROUP BY table_name, column_name, value QUALIFY position <= 10
