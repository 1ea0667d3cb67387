-- uses: pipelines, records, output_partitions, closings
WITH strides AS (
    SELECT run_id,
        CASE operator_name WHEN 'window' THEN 200 * (size_ms // slide_ms) ELSE rate // 5 END + 1 AS resolution
    FROM pipelines
    WHERE transactional = 'true' AND size_ms > 0 AND slide_ms > 0 AND rate > 0
),
samples AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, part_no ORDER BY input_ts, log_offset) AS sample_no
    FROM records
    JOIN strides USING (run_id)
    JOIN output_partitions USING (run_id, part_no)
    JOIN closings USING (run_id, part_no, txn_id)
    WHERE (log_offset - first_offset) % (resolution + 1) = resolution AND outcome = 'commit'
)
SELECT run_id, sample_no,
    string_agg(concat_ws(chr(9), input_ts, append_ms, closed_ms, closed_ms - input_ts), chr(9) ORDER BY part_no)
        AS report_line
FROM samples
GROUP BY run_id, sample_no, width
HAVING count(*) = width
