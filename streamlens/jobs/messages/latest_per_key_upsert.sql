SELECT msg_key, input_ts, seq, count(*) OVER (PARTITION BY msg_key) AS n
FROM messages
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY input_ts DESC, seq DESC) = 1
