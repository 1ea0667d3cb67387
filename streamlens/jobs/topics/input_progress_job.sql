-- uses: job_commits
SELECT * EXCLUDE (gained, elapsed_ms),
    CASE WHEN gained >= 0 AND elapsed_ms > 0 THEN 1000 * gained::DOUBLE / elapsed_ms END AS input_rate
FROM (
    SELECT *,
        committed_offset - lag(committed_offset) OVER by_line AS gained,
        commit_ms - lag(commit_ms) OVER by_line AS elapsed_ms
    FROM job_commits
    WINDOW by_line AS (PARTITION BY run_id, part_no ORDER BY line_no)
)
