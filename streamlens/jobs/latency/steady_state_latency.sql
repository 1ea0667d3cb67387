-- uses: ticked
SELECT run_id, part_no,
    count(*) FILTER (steady) AS samples,
    (sum(latency_ms) FILTER (steady) // nullif(samples, 0))::BIGINT AS mean_latency
FROM (SELECT *, sample_no BETWEEN 9 AND count(*) OVER (PARTITION BY run_id, part_no) - 9 AS steady FROM ticked)
GROUP BY run_id, part_no
