-- uses: pipelines, sent
WITH keyed AS (
    SELECT *, ((103183 * seq::HUGEINT + 116803) % keyspace + keyspace) % keyspace AS msg_key
    FROM sent JOIN pipelines USING (run_id)
    WHERE shuffle = 'true' AND state_bytes > 0 AND parallelism > 0 AND keys_per_part > 0
)
SELECT run_id, (msg_key // keys_per_part)::INT AS owner_no,
    count(DISTINCT msg_key) AS keys_held,
    keys_held * nullif(state_bytes // keys_per_part, 0) AS bytes_own_budget,
    keys_held * nullif(state_bytes // parallelism // keys_per_part, 0) AS bytes_shared_budget
FROM keyed
GROUP BY run_id, owner_no, state_bytes, parallelism, keys_per_part
