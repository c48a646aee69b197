-- uses: judged_records, gold_municipality_indicator
WITH entries AS (
    SELECT ano, 'batch' AS layer, 0 AS records FROM avaliacao_alfabetizacao
    UNION ALL SELECT ano, 'stream', 0 FROM eventos_streaming
    UNION ALL SELECT ano, unnest(['silver', route]), 0 FROM judged_records WHERE load = 'all'
    UNION ALL SELECT ano, 'gold', quantidade_registros FROM gold_municipality_indicator
)
SELECT ano, count(*) FILTER (layer = 'batch') AS batch_rows, count(*) FILTER (layer = 'stream') AS stream_rows,
    batch_rows + stream_rows - count(*) FILTER (layer = 'silver') AS duplicates_dropped,
    count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'approved') AS approved_rows,
    count(*) FILTER (layer = 'quarantine') AS quarantined_rows,
    count(*) FILTER (layer = 'state_total') AS state_level_rows,
    count(*) FILTER (layer = 'gold') AS gold_rows, sum(records)::BIGINT AS gold_records
FROM entries GROUP BY ano
