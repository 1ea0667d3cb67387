-- uses: sent
SELECT run_id, part_no, log_offset, key_3 AS msg_key,
    '{"inputTS":' || input_ts || ',"data":' || seq || ',"key":' || key_3 || '}' AS payload
FROM sent
