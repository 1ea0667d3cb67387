-- uses: pipelines
WITH fed AS (
    SELECT run_id, start_ms, rate // 4 AS share, unnest(range(150 * (rate // 4))) AS record_no
    FROM pipelines
    WHERE graph_only = 'false' AND rate >= 4
),
written AS (
    SELECT run_id, producer::INT AS producer, (record_no // share)::INT AS second_no, record_no,
        (start_ms + 1000 * record_no // share) || ' ' || (4 * record_no + producer) AS payload
    FROM fed, range(4) AS producers(producer)
)
SELECT run_id, producer, second_no, count(*) AS n,
    arg_min(payload, record_no) AS first_payload,
    arg_max(payload, record_no) AS last_payload
FROM written
GROUP BY ALL
