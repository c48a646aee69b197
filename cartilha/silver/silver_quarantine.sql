-- uses: judged_records
-- omits: payload
SELECT record_id, source, reasons[1] AS rejection_reason, reasons
FROM judged_records WHERE load = 'all' AND route = 'quarantine'
