-- Each message with the draw that decides whether it rewrites state.
SELECT *, ('0x' || left(md5('123123:' || seq), 8))::BIGINT AS draw, draw / 4294967296 < 0.0001 AS rewrites
FROM messages
