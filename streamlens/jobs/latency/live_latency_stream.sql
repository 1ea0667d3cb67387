-- uses: records
SELECT run_id, part_no, 1000 * floor(append_ms / 1000)::BIGINT AS second_ms, count(*) AS n,
    min(latency_ms) AS min_latency, avg(latency_ms) AS mean_latency, max(latency_ms) AS max_latency
FROM records
GROUP BY ALL
