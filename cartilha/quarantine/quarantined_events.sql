-- uses: json_objects
SELECT DISTINCT q.*, members['event_id'] ->> '$' AS event_id,
    CASE WHEN members['original_event_id']::VARCHAR LIKE '"_%"' THEN members['original_event_id'] ->> '$' END AS parent
FROM quarantine_records q JOIN json_objects ON json_text = payload
WHERE members['event_id']::VARCHAR LIKE '"_%"'
