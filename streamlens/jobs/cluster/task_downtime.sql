-- uses: timed_lines
WITH switches AS (
    SELECT run_id, line_no, time_ms,
        unnest(regexp_extract(message, '(?s)^(.+) switched from [A-Z]+ to ([A-Z]+)\.\s*$', ['task', 'state']))
    FROM timed_lines
    WHERE file_name = 'master' AND time_ms IS NOT NULL
)
SELECT run_id, line_no, task, time_ms AS failed_ms,
    time_ms - (SELECT max(kill_ms) FROM kill_records WHERE run_id = failed.run_id AND kill_ms <= failed.time_ms)
        AS detect_ms,
    (
        SELECT arg_min(time_ms, line_no) FROM switches
        WHERE run_id = failed.run_id AND task = failed.task AND state = 'RUNNING' AND line_no > failed.line_no
    ) - time_ms AS downtime_ms
FROM switches AS failed
WHERE state = 'FAILED'
