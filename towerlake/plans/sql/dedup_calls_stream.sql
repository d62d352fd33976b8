-- needs: accepted_calls
SELECT partition_id, msg_offset, lower(call_id) AS call_id, subscribers_id, call_start, call_end,
       duration_sec, call_type, tower_id
FROM accepted_calls
WHERE regexp_full_match(call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
QUALIFY row_number() OVER (PARTITION BY lower(call_id) ORDER BY broker_ts, partition_id, msg_offset) = 1
