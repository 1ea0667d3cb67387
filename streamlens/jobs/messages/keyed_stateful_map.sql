-- uses: drawn
SELECT msg_key, n_seen, seq, input_ts, draw,
    1 + count(*) FILTER (rewrites) OVER (PARTITION BY msg_key ORDER BY n_seen) AS n_writes,
    (((103183 * msg_key::HUGEINT + 116803) % 400000 + 400000) % 400000)::BIGINT AS out_key
FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY arrival_ms, input_ts, seq) AS n_seen FROM drawn)
