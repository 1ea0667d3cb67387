-- uses: journeys
SELECT run_id, input_ts, seq, entered_ms - input_ts AS produce_ms, left_ms - entered_ms AS job_ms FROM journeys
