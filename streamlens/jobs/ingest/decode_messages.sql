-- uses: decoded_input, sent
SELECT run_id, part_no, log_offset, sent.seq IS NOT NULL AS valid, sent.input_ts, sent.seq, key_1 AS msg_key,
    CASE WHEN sent.seq IS NULL THEN payload END AS raw_payload
FROM decoded_input LEFT JOIN sent USING (run_id, part_no, log_offset)
