-- uses: readings, rates
WITH reported AS (
    SELECT run_id, time_ms AS reported_ms, sum(reading) AS total
    FROM readings
    WHERE kind = 'rate'
    GROUP BY run_id, time_ms
    HAVING count(reading) = count(*)
),
errors AS (
    SELECT run_id, total, abs(total - avg(rate)) AS miss
    FROM reported JOIN rates USING (run_id)
    WHERE time_ms > reported_ms - 5000 AND time_ms <= reported_ms
    GROUP BY run_id, reported_ms, total
)
SELECT run_id, count(*) AS rounds, avg(total) AS mean_reported, avg(miss) AS mean_abs_error, max(miss) AS max_abs_error
FROM errors
GROUP BY run_id
