-- needs: cdr_decoded
SELECT partition_id, msg_offset, call_id, subscribers_id, call_start, call_end, duration_sec,
       call_type, tower_id, broker_ts
FROM cdr_decoded WHERE reject_reason IS NULL
