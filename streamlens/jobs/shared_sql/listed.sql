-- The host of each entry in the replies about a vertex.
-- uses: replies
SELECT * FROM (
    SELECT run_id, time_ms, subject AS vertex_id, subtask::INT AS subtask,
        string_split(document ->> ('$.taskmanagers[' || subtask || '].host'), ':')[1] AS host
    FROM (
        SELECT *, unnest(range(json_array_length(document, '$.taskmanagers')::BIGINT)) AS subtask
        FROM replies
        WHERE kind = 'hosts'
    )
)
WHERE host IS NOT NULL
