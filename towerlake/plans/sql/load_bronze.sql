-- needs: accepted_calls
SELECT partition_id, msg_offset, call_id, subscribers_id, call_start, call_end, duration_sec,
       call_type, tower_id, CAST(call_start AS DATE) AS call_date
FROM accepted_calls
WHERE broker_ts < TIMESTAMP '${run_date} 00:00:00' + INTERVAL 1 DAY
