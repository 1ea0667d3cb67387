-- uses: generated
SELECT run_id, seq, subtask, input_ts, msg_key FROM generated
