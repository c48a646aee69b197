-- uses: judged_messages, json_objects
SELECT payload, correction,
    CASE
        WHEN r.members IS NULL THEN 'bad_correction'
        WHEN r.rejection_reason IS NOT NULL THEN 'rejected'
        WHEN event_id IN (SELECT event_id FROM eventos_streaming) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY event_id, r.rejection_reason ORDER BY payload, correction) > 1
            THEN 'duplicate'
        ELSE 'replayed'
    END AS outcome,
    nullif(r.rejection_reason, 'malformed') AS rejection_reason, event_id,
    original.members['event_id'] ->> '$' AS original_event_id
FROM judged_messages r LEFT JOIN json_objects original ON json_text = payload
WHERE correction IS NOT NULL
