-- uses: judged_messages
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS window_start, count(*) AS rows_read,
    count(*) FILTER (rejection_reason IS NULL) AS rows_accepted, rows_read - rows_accepted AS rows_rejected,
    count(*) FILTER (rejection_reason = 'malformed') AS rows_malformed, rows_rejected / rows_read AS rejection_rate,
    rows_rejected * 20 > rows_read AS alert, max(event_time) FILTER (rejection_reason IS NULL) AS max_event_time
FROM judged_messages WHERE message_id IS NOT NULL GROUP BY window_start
