-- uses: job_commits
SELECT polls.run_id, polls.part_no, time_ms, committed_offset,
    high_offset - committed_offset AS lag_records,
    time_ms - commit_ms AS commit_age_ms
FROM offset_polls AS polls
LEFT JOIN job_commits AS commits
    ON commits.run_id = polls.run_id AND commits.part_no = polls.part_no AND commit_ms <= time_ms
WHERE topic = 'benchmark-input'
QUALIFY row_number() OVER (PARTITION BY polls.run_id, polls.part_no, time_ms ORDER BY commit_ms DESC, line_no DESC) = 1
