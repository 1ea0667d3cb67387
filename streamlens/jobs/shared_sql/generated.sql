-- 150 seconds of messages for each run without topics.
-- uses: pipelines
SELECT run_id, operator_name, stages, shuffle, keyspace, size_ms, slide_ms, seq,
    (seq % parallelism)::INT AS subtask,
    start_ms + 1000 * seq // rate AS input_ts,
    CASE shuffle
        WHEN 'true' THEN (103183 * seq + 116803) % keyspace
        ELSE seq % keys_per_part + keys_per_part * (seq % parallelism)
    END::BIGINT AS msg_key
FROM (
    SELECT *, unnest(range(150 * rate)) AS seq
    FROM pipelines
    WHERE graph_only = 'true' AND shuffle IN ('true', 'false') AND parallelism > 0 AND rate > 0 AND keys_per_part > 0
)
