-- uses: grown, rates
WITH polled AS (SELECT * FROM grown WHERE topic = 'benchmark-output')
SELECT run_id, time_ms, rate AS throughput,
    list((1000 * coalesce(polled.growth, 0)::HUGEINT // elapsed_ms)::BIGINT ORDER BY part_no) AS part_rates
FROM rates
JOIN (SELECT DISTINCT run_id, part_no FROM polled) USING (run_id)
LEFT JOIN polled USING (run_id, part_no, time_ms)
GROUP BY run_id, time_ms, rate
