-- Each network snapshot with its two byte counters, if both can be read.
SELECT run_id, host, time_ms,
    CASE WHEN readable THEN words[2]::BIGINT END AS rx,
    CASE WHEN readable THEN words[10]::BIGINT END AS tx
FROM (
    SELECT *, regexp_full_match(words[2], '[0-9]{1,18}') AND regexp_full_match(words[10], '[0-9]{1,18}') AS readable
    FROM (
        SELECT *, [
            regexp_extract_all(line, '\S+')
            FOR line IN string_split(counters, chr(10))
            IF regexp_extract(line, '\S+') = 'eth0:'
        ][1] AS words
        FROM net_snapshots
    )
)
