-- uses: replies, growing
WITH polls AS (
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY time_ms, subject))::INT AS poll_no,
        nullif(regexp_extract(reply, '(?m)\(([A-Z]+)\)$', 1), '') AS job_state
    FROM replies
    WHERE kind = 'status'
),
troubles AS (
    SELECT * FROM polls
    WHERE poll_no <= 10 AND job_state IS DISTINCT FROM 'RUNNING'
    QUALIFY poll_no = min(poll_no) OVER (PARTITION BY run_id)
),
active AS (
    SELECT * FROM growing QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY active_ms, host) = 1
)
SELECT run_id,
    CASE
        WHEN poll_no IS NULL THEN 'healthy'
        WHEN job_state IS NOT NULL THEN 'bad_state'
        WHEN poll_no = 1 THEN 'crashed'
        ELSE 'stopped'
    END AS verdict,
    poll_no, job_state, host AS active_host, active_ms,
    (
        SELECT count(*) FROM log_lines
        WHERE run_id = runs.run_id AND file_name = 'master'
            AND contains(line_text, '- ') AND ends_with(line_text, 'RUNNING to FAILED.')
    ) AS failed_tasks
FROM (SELECT DISTINCT run_id FROM polls) AS runs LEFT JOIN troubles USING (run_id) LEFT JOIN active USING (run_id)
