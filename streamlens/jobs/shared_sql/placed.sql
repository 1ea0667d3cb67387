-- The host of each task at each look at the job.
-- uses: replies, listed
SELECT run_id, time_ms AS seen_ms, stage_no::INT AS stage_no, subtask, vertex_id, host
FROM (
    SELECT run_id, time_ms, stage_no, document ->> ('$.vertices[' || stage_no || '].id') AS vertex_id
    FROM (
        SELECT *, unnest(range(json_array_length(document, '$.vertices')::BIGINT)) AS stage_no
        FROM (
            SELECT * FROM replies
            WHERE kind = 'job'
            QUALIFY row_number() OVER (PARTITION BY run_id, time_ms ORDER BY subject) = 1
        )
    )
)
JOIN listed USING (run_id, time_ms, vertex_id)
