-- uses: distinct_attempts
SELECT gold.run_id, gold.started_at AS gold_started_at,
    CASE
        WHEN gate.status IS NULL THEN 'no_gate'
        WHEN gate.status != 'SUCCESS' THEN 'gate_not_passed'
        WHEN gate.finished_at IS NULL OR gate.finished_at > gold.started_at THEN 'gate_unfinished'
    END AS violation,
    gate.status AS gate_status, gate.started_at AS gate_started_at, gold.rows_written
FROM (FROM distinct_attempts WHERE task_name = 'gold' AND status = 'SUCCESS') gold
ASOF LEFT JOIN (FROM distinct_attempts WHERE task_name = 'quality') gate
    ON gate.run_id = gold.run_id AND gold.started_at >= gate.started_at
WHERE violation IS NOT NULL
