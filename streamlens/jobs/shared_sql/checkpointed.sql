-- Each started checkpoint with the first end that follows its first start.
-- uses: timed_lines
WITH steps AS (
    SELECT run_id, line_no, time_ms,
        try_cast(split_part(message, ' ', 2) AS BIGINT) AS checkpoint_no,
        rtrim(split_part(message, ' ', 3), '.') AS verb,
        try_cast(ltrim(split_part(message, ' ', 4), '(') AS BIGINT) AS size_bytes
    FROM timed_lines
    WHERE file_name = 'master' AND time_ms IS NOT NULL
        AND regexp_full_match(message, 'Checkpoint [0-9]{1,18} (started|abandoned|completed \([0-9]{1,18} bytes\))\.')
),
starts AS (
    SELECT * FROM steps
    WHERE verb = 'started'
    QUALIFY row_number() OVER (PARTITION BY run_id, checkpoint_no ORDER BY line_no) = 1
)
SELECT starts.run_id, starts.checkpoint_no, starts.time_ms AS started_ms, coalesce(ends.verb, 'pending') AS outcome,
    ends.time_ms - starts.time_ms AS duration_ms, ends.size_bytes
FROM starts
LEFT JOIN steps AS ends
    ON ends.run_id = starts.run_id AND ends.checkpoint_no = starts.checkpoint_no
    AND ends.verb <> 'started' AND ends.line_no > starts.line_no
QUALIFY row_number() OVER (PARTITION BY starts.run_id, starts.checkpoint_no ORDER BY ends.line_no) = 1
