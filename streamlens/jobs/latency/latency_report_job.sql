-- uses: ticked, output_partitions
SELECT run_id, sample_no,
    string_agg(concat_ws(chr(9), input_ts, append_ms, 0, latency_ms), chr(9) ORDER BY part_no) AS report_line
FROM ticked JOIN output_partitions USING (run_id, part_no)
GROUP BY run_id, sample_no, width
HAVING count(*) = width
