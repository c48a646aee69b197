SELECT rejection_date, task_name, rejection_reason, count(*) AS records, count(DISTINCT payload) AS distinct_payloads,
    count(DISTINCT run_id) AS runs, count(correction) AS with_correction,
    count(*) / sum(count(*)) OVER (PARTITION BY rejection_date, task_name) AS share
FROM (SELECT DISTINCT *, timezone('UTC', ingestion_timestamp)::DATE AS rejection_date FROM quarantine_records)
GROUP BY rejection_date, task_name, rejection_reason
