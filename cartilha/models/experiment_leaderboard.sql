WITH scored AS (
    SELECT r.*, list_filter(metrics, lambda it: it.name = objective)[-1].value AS score, if(maximize, -1, 1) AS sign
    FROM experiment_runs r JOIN experiment_studies USING (study_id)
    WHERE status = 'SUCCESS' AND data_version IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (peers ORDER BY sign * score) AS rank,
        row_number() OVER (peers ORDER BY sign * score, started_at, experiment_run_id) = 1 AS is_best,
        sign * min(if(is_baseline, sign * score, NULL)) OVER peers AS baseline_score,
        min(started_at) OVER peers AS opened_at
    FROM scored WHERE isfinite(score) WINDOW peers AS (PARTITION BY study_id, data_version)
)
SELECT experiment_run_id, study_id, data_version, model, score, rank, is_best, baseline_score,
    sign * (baseline_score - score) AS gain,
    is_best AND rank() OVER (PARTITION BY study_id ORDER BY opened_at DESC, data_version DESC) = 1 AS is_champion
FROM ranked
