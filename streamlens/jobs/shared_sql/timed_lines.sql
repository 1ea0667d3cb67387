-- Each log line with the time that starts it, if any, and the text after its first " - ".
SELECT *,
    epoch_ms(try_strptime(
        regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}'), '%Y-%m-%d %H:%M:%S,%g'
    )) AS time_ms,
    CASE WHEN contains(line_text, ' - ') THEN substr(line_text, strpos(line_text, ' - ') + 3) END AS message
FROM log_lines
