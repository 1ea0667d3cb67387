-- The first record of each partition in every third of a second, numbered by creation time.
-- uses: records
SELECT *, row_number() OVER (PARTITION BY run_id, part_no ORDER BY input_ts, log_offset) AS sample_no
FROM (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY run_id, part_no, floor(3 * append_ms / 1000) ORDER BY log_offset) = 1
)
