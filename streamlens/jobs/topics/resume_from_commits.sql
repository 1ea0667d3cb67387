-- uses: job_commits, killed
WITH saved AS (
    SELECT run_id, part_no, arg_max(committed_offset, line_no) AS saved_offset
    FROM job_commits JOIN killed USING (run_id)
    WHERE commit_ms <= first_kill_ms
    GROUP BY ALL
),
resumed AS (
    SELECT *, coalesce(saved_offset, min(log_offset) OVER (PARTITION BY run_id, part_no)) AS resume_offset
    FROM (SELECT DISTINCT * FROM input_log) JOIN killed USING (run_id) LEFT JOIN saved USING (run_id, part_no)
)
SELECT run_id, part_no, resume_offset, saved_offset IS NOT NULL AS from_commit,
    count(*) FILTER (log_offset >= resume_offset AND append_ms <= first_kill_ms) AS backlog,
    count(*) FILTER (log_offset >= resume_offset AND append_ms > first_kill_ms) AS later_rows
FROM resumed
GROUP BY run_id, part_no, resume_offset, from_commit
