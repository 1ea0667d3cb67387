-- uses: sent
SELECT run_id, part_no, log_offset,
    '{"inputTS":' || input_ts || ',"data":' || seq || ',"key":' || key_1 || '}' AS payload
FROM sent
