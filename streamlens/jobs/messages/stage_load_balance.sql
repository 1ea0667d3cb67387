WITH RECURSIVE staged AS (
    SELECT 0 AS stage_no, (msg_key % 400000 + 400000) % 400000 AS msg_key FROM messages
    UNION ALL
    SELECT stage_no + 1, (103183 * msg_key + 116803) % 400000 FROM staged WHERE stage_no < 8
)
SELECT stage_no, (msg_key // 1000)::INT AS owner_no,
    sum(uses)::BIGINT AS n,
    count(*) AS n_keys,
    first(msg_key ORDER BY uses DESC, msg_key) AS top_key,
    sum(uses) / (SELECT count(*) FROM messages) AS load_share
FROM (SELECT stage_no, msg_key, count(*) AS uses FROM staged GROUP BY ALL)
GROUP BY stage_no, owner_no
