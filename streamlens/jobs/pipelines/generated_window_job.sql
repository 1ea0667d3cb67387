-- uses: generated
WITH RECURSIVE staged AS (
    SELECT *, CASE shuffle WHEN 'true' THEN stages - 1 ELSE 0 END AS stages_left
    FROM generated
    WHERE operator_name = 'window' AND stages > 0 AND size_ms > 0 AND slide_ms > 0
    UNION ALL
    SELECT * REPLACE (
        ((103183 * msg_key::HUGEINT + 116803) % keyspace)::BIGINT AS msg_key, stages_left - 1 AS stages_left
    )
    FROM staged
    WHERE stages_left > 0
),
windows AS (
    SELECT run_id, count(*) AS n, arg_max(msg_key, seq) AS winning_key
    FROM (
        SELECT *,
            unnest(range(slide_ms * floor(input_ts / slide_ms)::BIGINT, input_ts - size_ms, -slide_ms)) AS start_ms
        FROM staged
        WHERE stages_left = 0
    )
    GROUP BY run_id, start_ms, CASE shuffle WHEN 'true' THEN msg_key END
)
SELECT run_id, count(*) AS results, sum(n - 1)::BIGINT AS merges, max(n) AS fullest, sum(winning_key)::BIGINT AS key_sum
FROM windows
GROUP BY run_id
