-- uses: replies, listed
WITH live AS (
    SELECT run_id, time_ms, regexp_replace(line, '^\s+|\s+$', '', 'g') AS host
    FROM (SELECT *, unnest(string_split(reply, chr(10))) AS line FROM replies WHERE kind = 'workers')
    WHERE host <> ''
)
SELECT run_id, time_ms, host, min(side) AS side
FROM (SELECT *, 'standby' AS side FROM live UNION ALL SELECT run_id, time_ms, host, 'gone' FROM listed)
SEMI JOIN live USING (run_id, time_ms)
GROUP BY run_id, time_ms, host
HAVING count(*) = 1
