-- uses: drawn
SELECT subtask, ((msg_key % 1000 + 1000) % 1000)::INT AS slot,
    count(*) AS n_seen,
    1 + count(*) FILTER (rewrites) AS n_writes,
    max(arrival_ms) FILTER (rewrites) AS last_rewrite_ms
FROM drawn
GROUP BY subtask, slot
