-- needs: cdr_decoded
SELECT partition_id, msg_offset, payload, reject_reason, broker_ts
FROM cdr_decoded WHERE reject_reason IS NOT NULL
