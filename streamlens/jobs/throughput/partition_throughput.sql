-- uses: grown
SELECT run_id, topic, part_no, time_ms, own_elapsed_ms AS elapsed_ms, growth,
    (1000 * growth::HUGEINT // own_elapsed_ms)::BIGINT AS rate
FROM grown
WHERE own_elapsed_ms IS NOT NULL
