-- uses: quarantined_events
WITH RECURSIVE links AS (
    SELECT event_id, min(parent) FILTER (parent != event_id) AS parent_event_id FROM quarantined_events GROUP BY ALL
), roots AS (
    SELECT unnest([event_id, parent_event_id]) AS event_id FROM links
    EXCEPT SELECT event_id FROM links WHERE parent_event_id IS NOT NULL
), descendants AS (
    SELECT event_id, event_id AS root_event_id, 0 AS depth FROM roots
    UNION ALL
    SELECT l.event_id, root_event_id, depth + 1 FROM descendants d JOIN links l ON l.parent_event_id = d.event_id
)
SELECT *, depth IS NULL AS in_loop FROM links LEFT JOIN descendants USING (event_id)
