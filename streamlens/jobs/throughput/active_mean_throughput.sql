-- uses: topic_rates
SELECT run_id, topic,
    count(growth) AS ticks,
    count(*) FILTER (growth > 0) AS active_ticks,
    floor(favg(1000 * growth / elapsed_ms) FILTER (growth > 0) + 1e-10)::BIGINT AS active_mean
FROM (SELECT DISTINCT run_id, topic FROM offset_polls) LEFT JOIN topic_rates USING (run_id, topic)
GROUP BY run_id, topic
