-- The metric probes with their truncated readings.
-- uses: replies
SELECT run_id, time_ms, kind, subject,
    try_cast(regexp_extract(document ->> '$[0].value', '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS reading
FROM replies
WHERE kind IN ('rate', 'latency')
