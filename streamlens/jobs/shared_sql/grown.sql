-- Each poll with its growth since the partition's previous one.
SELECT *,
    coalesce(high_offset - lag(high_offset) OVER polled, 0) AS growth,
    time_ms - lag(time_ms) OVER polled AS own_elapsed_ms
FROM offset_polls
WINDOW polled AS (PARTITION BY run_id, topic, part_no ORDER BY time_ms)
