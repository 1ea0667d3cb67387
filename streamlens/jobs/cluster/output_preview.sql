SELECT run_id, file_name, line_no, line_text
FROM (
    SELECT *, row_number() OVER (in_file ORDER BY line_no) AS place, least(count(*) OVER in_file, 36) AS last_place
    FROM log_lines
    WHERE ends_with(file_name, '.out')
    WINDOW in_file AS (PARTITION BY run_id, file_name)
)
WHERE last_place > 31 AND place BETWEEN last_place - 4 AND last_place
