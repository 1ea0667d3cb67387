-- uses: readings
SELECT run_id, time_ms, count(*) AS subtasks, count(*) - count(reading) AS unreadable,
    coalesce(sum(reading), 0)::BIGINT AS throughput
FROM readings
WHERE kind = 'rate'
GROUP BY run_id, time_ms
