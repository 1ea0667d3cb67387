-- Each data row of the output topic once, with its payload as JSON and its creation time where they can be read.
SELECT *,
    try_cast(regexp_extract(document ->> '$.inputTS', '^(?:[A-Za-z]{2})?([0-9]{1,18})$', 1) AS BIGINT) AS input_ts
FROM (
    SELECT run_id, part_no, log_offset, append_ms, txn_id, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM (SELECT DISTINCT * FROM output_log WHERE marker IS NULL)
)
