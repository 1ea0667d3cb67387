-- For each worker, the first time at which its output, already begun, had grown.
-- uses: replies
SELECT run_id, subject AS host, min(time_ms) AS active_ms
FROM (
    SELECT *, lag(lines) OVER (PARTITION BY run_id, subject ORDER BY time_ms) AS earlier
    FROM (SELECT *, try_cast(regexp_extract(reply, '^[0-9]+') AS HUGEINT) AS lines FROM replies WHERE kind = 'lines')
    WHERE lines IS NOT NULL
)
WHERE earlier <> 0 AND lines > earlier
GROUP BY ALL
