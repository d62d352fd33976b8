-- needs: accepted_calls
SELECT partition_id, msg_offset, call_id, 'bad_call_id' AS reject_reason
FROM accepted_calls
WHERE CAST(call_start AS DATE) = DATE '${run_date}'
  AND NOT regexp_full_match(call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
