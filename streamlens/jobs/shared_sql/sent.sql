-- The messages of the input topic, with their keys among 1000 after one, two and three scrambles.
-- uses: decoded_input
SELECT run_id, part_no, log_offset, append_ms, input_ts, seq,
    (((103183 * seq::HUGEINT + 116803) % 1000 + 1000) % 1000)::BIGINT AS key_1,
    (103183 * key_1 + 116803) % 1000 AS key_2,
    (103183 * key_2 + 116803) % 1000 AS key_3
FROM decoded_input
WHERE input_ts IS NOT NULL AND seq IS NOT NULL
