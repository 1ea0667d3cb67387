SELECT run_id, line_no, substr(line_text, strpos(line_text, '- ')) AS failure_text
FROM log_lines
WHERE file_name = 'master' AND contains(line_text, '- ') AND ends_with(line_text, 'RUNNING to FAILED.')
