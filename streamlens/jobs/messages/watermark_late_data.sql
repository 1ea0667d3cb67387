-- A micro-batch is half a minute of arrivals. Its watermark follows the batches before it, and starts at the epoch.
WITH batched AS (
    SELECT *, 1000 * floor(input_ts / 1000)::BIGINT AS window_start_ms, floor(arrival_ms / 30000) AS batch_no
    FROM messages
),
watermarks AS (
    SELECT batch_no,
        greatest(0, max(max(input_ts)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1)
            AS watermark
    FROM batched
    GROUP BY batch_no
)
SELECT subtask, window_start_ms,
    count(*) FILTER (in_time) AS n,
    max(input_ts) FILTER (in_time) AS input_ts,
    first(seq ORDER BY judged.input_ts DESC, seq DESC) FILTER (in_time) AS seq,
    count(*) FILTER (NOT in_time) AS dropped,
    window_start_ms + 1000 <= (SELECT greatest(0, max(input_ts) - 1) FROM messages) AS closed
FROM (SELECT *, window_start_ms + 1000 > watermark AS in_time FROM batched JOIN watermarks USING (batch_no)) AS judged
GROUP BY subtask, window_start_ms
