-- uses: silver_approved
WITH checks (check_name, value, threshold) AS (
    SELECT 'volume', count(*)::DOUBLE, 1::DOUBLE FROM silver_approved
    UNION ALL SELECT 'duplicate_ids', count(*) - count(DISTINCT record_id), 0 FROM silver_approved
    UNION ALL
    SELECT 'integrity', coalesce(avg((id_municipio IN (SELECT id_municipio FROM municipio))::INTEGER), 0), 0.98
    FROM silver_approved
    UNION ALL
    SELECT 'coverage', coalesce(avg((id_municipio IN (SELECT id_municipio FROM silver_approved))::INTEGER), 0), 0.9
    FROM municipio
), verdicts AS (
    SELECT *, CASE check_name WHEN 'duplicate_ids' THEN value = threshold ELSE value >= threshold END AS passed
    FROM checks
)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM verdicts
