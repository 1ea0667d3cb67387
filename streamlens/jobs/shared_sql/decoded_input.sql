-- Each row of the input topic once, with the two integers that begin its payload where they can be read.
SELECT DISTINCT run_id, part_no, log_offset, append_ms, payload,
    try_cast(regexp_extract(split_part(payload, ' ', 1), '^[+-]?[0-9]+$') AS BIGINT) AS input_ts,
    try_cast(regexp_extract(split_part(payload, ' ', 2), '^[+-]?[0-9]+$') AS BIGINT) AS seq
FROM input_log
