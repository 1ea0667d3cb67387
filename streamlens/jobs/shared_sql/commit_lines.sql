-- The commits and deletions of the commit dumps.
SELECT * FROM (
    SELECT run_id, line_no, words[1] AS group_name, words[2] AS topic,
        try_cast(regexp_extract(words[3], '^[0-9]{1,9}$') AS INT) AS part_no,
        try_cast(regexp_extract(words[5], '^[0-9]{1,18}$') AS BIGINT) AS committed_offset,
        try_cast(regexp_extract(words[8], '^[0-9]{1,18}$') AS BIGINT) AS commit_ms,
        len(words) = 4 AND words[4] = 'NULL' AS is_deletion
    FROM (
        SELECT *, regexp_extract_all(translate(line_text, '[,]:', '    '), '\S+') AS words
        FROM log_lines
        WHERE file_name = 'commits'
    )
)
WHERE part_no IS NOT NULL AND (is_deletion OR (committed_offset IS NOT NULL AND commit_ms IS NOT NULL))
