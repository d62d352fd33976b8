-- needs: accepted_calls
SELECT partition_id, msg_offset, call_id, subscribers_id, call_start, call_end, duration_sec,
       call_type, tower_id
FROM accepted_calls
