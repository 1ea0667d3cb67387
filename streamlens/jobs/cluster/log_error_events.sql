-- uses: timed_lines
WITH owned AS (
    SELECT *, count(time_ms) OVER (PARTITION BY run_id, file_name ORDER BY line_no) AS entry_no
    FROM timed_lines
    WHERE file_name = 'master' OR ends_with(file_name, '.log')
),
traces AS (
    SELECT run_id, file_name, entry_no, count(*) AS lines, string_agg(line_text, chr(10) ORDER BY line_no) AS trace
    FROM owned
    WHERE time_ms IS NULL
    GROUP BY ALL
)
SELECT run_id, file_name, line_no, time_ms, regexp_extract_all(line_text, '\S+')[3] AS log_level, message,
    coalesce(lines, 0) AS trace_lines, trace
FROM owned LEFT JOIN traces USING (run_id, file_name, entry_no)
WHERE time_ms IS NOT NULL AND (log_level IN ('WARN', 'ERROR') OR lines > 0)
