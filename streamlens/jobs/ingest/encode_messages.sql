SELECT subtask, arrival_ms, '{"inputTS":' || input_ts || ',"data":' || seq || ',"key":' || msg_key || '}' AS payload
FROM messages
