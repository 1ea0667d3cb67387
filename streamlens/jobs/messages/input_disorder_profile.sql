WITH trailing_by AS (
    SELECT subtask, greatest(max(input_ts) OVER earlier - input_ts, 0) AS lateness
    FROM messages
    WINDOW earlier AS (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT subtask, delay_ms, count(*) AS n, count(*) FILTER (lateness > delay_ms) AS late, max(lateness) AS max_lateness
FROM trailing_by, (VALUES (1), (10), (100), (1000), (5000)) AS delays(delay_ms)
GROUP BY subtask, delay_ms
