-- uses: generated
WITH RECURSIVE staged AS (
    SELECT run_id, subtask, keyspace, msg_key, CASE shuffle WHEN 'true' THEN stages ELSE 0 END AS stages_left
    FROM generated
    WHERE operator_name = 'map' AND stages > 0
    UNION ALL
    SELECT run_id, subtask, keyspace, ((103183 * msg_key::HUGEINT + 116803) % keyspace)::BIGINT, stages_left - 1
    FROM staged
    WHERE stages_left > 0
)
SELECT run_id, subtask, count(*) AS n, count(DISTINCT msg_key) AS distinct_keys, sum(msg_key)::BIGINT AS key_sum
FROM staged
WHERE stages_left = 0
GROUP BY ALL
