-- uses: sent, outputs, closings
WITH tallies AS (
    SELECT run_id, coalesce(ins, 0) AS ins, coalesce(outs, 0) AS outs
    FROM (SELECT run_id, input_ts, seq, count(*) AS ins FROM sent GROUP BY ALL)
    FULL JOIN (
        SELECT run_id, input_ts, seq, count(*) AS outs
        FROM outputs LEFT JOIN closings USING (run_id, part_no, txn_id)
        WHERE txn_id IS NULL OR outcome = 'commit'
        GROUP BY ALL
    ) USING (run_id, input_ts, seq)
)
SELECT run_id,
    coalesce(sum(ins), 0)::BIGINT AS sent,
    coalesce(sum(outs), 0)::BIGINT AS delivered,
    coalesce(sum(ins - outs) FILTER (ins > outs), 0)::BIGINT AS lost,
    coalesce(sum(outs - ins) FILTER (outs > ins AND ins > 0), 0)::BIGINT AS duplicated,
    coalesce(sum(outs) FILTER (ins = 0), 0)::BIGINT AS unexpected,
    lost + duplicated + unexpected = 0 AS exactly_once
FROM (SELECT run_id FROM input_log INTERSECT SELECT run_id FROM output_log) LEFT JOIN tallies USING (run_id)
GROUP BY run_id
