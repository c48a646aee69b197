-- uses: judged_messages
SELECT message_id, event_id, CASE WHEN rejection_reason IS NULL THEN 'bronze' ELSE 'quarantine' END AS destination,
    rejection_reason
FROM judged_messages WHERE message_id IS NOT NULL
