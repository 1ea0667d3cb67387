-- uses: output_partitions
WITH ticks AS (
    SELECT run_id,
        1000 * unnest(generate_series(floor(min(append_ms) / 1000)::BIGINT, ceil(max(append_ms) / 1000)::BIGINT))
            AS tick_ms
    FROM output_log
    GROUP BY run_id
)
SELECT run_id, part_no, tick_ms, coalesce(
    (
        SELECT max(log_offset) + 1 FROM output_log AS log
        WHERE log.run_id = ticks.run_id AND log.part_no = output_partitions.part_no AND append_ms <= tick_ms
    ),
    first_offset
) AS high_offset
FROM ticks JOIN output_partitions USING (run_id)
