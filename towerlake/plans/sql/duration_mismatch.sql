-- needs: accepted_calls
SELECT partition_id, msg_offset, call_id, duration_sec,
       CAST(epoch(call_end) - epoch(call_start) AS BIGINT) AS span_sec
FROM accepted_calls
WHERE call_start IS NOT NULL AND call_end IS NOT NULL
  AND CAST(epoch(call_end) - epoch(call_start) AS BIGINT) <> duration_sec
