-- uses: records, output_partitions
SELECT run_id, part_no, log_offset, input_ts, append_ms, latency_ms
FROM records JOIN output_partitions USING (run_id, part_no)
WHERE (log_offset - first_offset) % 202 = 201
