-- The output rows that name their message with two 64-bit integers.
-- uses: decoded_output
SELECT * FROM (
    SELECT run_id, part_no, log_offset, append_ms, txn_id,
        try_cast(document ->> '$.inputTS' AS BIGINT) AS input_ts,
        try_cast(document ->> '$.data' AS BIGINT) AS seq
    FROM decoded_output
    WHERE json_type(document, '$.inputTS') IN ('BIGINT', 'UBIGINT')
        AND json_type(document, '$.data') IN ('BIGINT', 'UBIGINT')
)
WHERE input_ts IS NOT NULL AND seq IS NOT NULL
