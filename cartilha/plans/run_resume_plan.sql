-- uses: audit_log_upsert
WITH RECURSIVE direct (task_name, needs) AS (
    VALUES ('bronze_batch', 'setup'), ('bronze_streaming', 'setup'), ('silver', 'bronze_batch'),
        ('silver', 'bronze_streaming'), ('quality', 'silver'), ('gold', 'quality'), ('serving', 'gold'), ('ml', 'gold'),
        ('monitoring', 'serving'), ('monitoring', 'ml')
), upstream AS (
    SELECT * FROM direct
    UNION SELECT u.task_name, d.needs FROM upstream u JOIN direct d ON d.task_name = u.needs
), names AS (SELECT task_name FROM direct UNION SELECT needs FROM direct),
tasks AS (
    SELECT run_id, task_name, status AS last_status
    FROM (SELECT DISTINCT run_id, unnest((SELECT list(task_name) FROM names)) AS task_name
          FROM run_metrics SEMI JOIN names USING (task_name))
    LEFT JOIN audit_log_upsert USING (run_id, task_name)
), judged AS (
    SELECT *, CASE WHEN last_status IS NULL THEN 'not_started' WHEN last_status = 'SUCCESS' THEN 'upstream'
            ELSE 'unfinished' END AS reason,
        NOT EXISTS (SELECT 1 FROM upstream u JOIN tasks other ON other.task_name = u.needs
                    WHERE u.task_name = t.task_name AND other.run_id = t.run_id
                        AND other.last_status IS DISTINCT FROM 'SUCCESS') AS ready
    FROM tasks t
)
SELECT * FROM judged WHERE reason != 'upstream' OR NOT ready
