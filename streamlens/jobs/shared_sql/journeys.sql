-- The messages found in both topics, with the times at which they first appear in each.
-- uses: sent, outputs
SELECT run_id, input_ts, seq, min(sent.append_ms) AS entered_ms, min(outputs.append_ms) AS left_ms
FROM sent JOIN outputs USING (run_id, input_ts, seq)
GROUP BY ALL
