-- uses: canonical_bronze_rows
-- The winning row of each record among all bronze rows, the old ones, the new ones, and the events alone.
WITH loads AS (
    SELECT 'all' AS load, * FROM canonical_bronze_rows
    UNION ALL SELECT CASE WHEN is_new THEN 'new' ELSE 'old' END, * FROM canonical_bronze_rows
    UNION ALL SELECT 'events', * FROM canonical_bronze_rows WHERE table_name = 'eventos_streaming'
)
SELECT * FROM loads
QUALIFY row_number() OVER (
    PARTITION BY load, record_id
    ORDER BY _ingestion_timestamp DESC, taxa_alfabetizacao DESC NULLS LAST, raw_score DESC NULLS LAST,
        event_time DESC NULLS LAST, schema_version DESC NULLS LAST, _source_file DESC) = 1
