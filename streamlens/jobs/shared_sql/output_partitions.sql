-- The partitions of the output topic, with their lowest offset and the number of partitions in their run.
SELECT run_id, part_no, min(log_offset) AS first_offset, count(*) OVER (PARTITION BY run_id) AS width
FROM output_log
GROUP BY run_id, part_no
