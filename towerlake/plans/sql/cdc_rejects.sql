-- needs: change_decoded
SELECT topic, partition_id, msg_offset, payload, reject_reason
FROM change_decoded WHERE reject_reason IS NOT NULL
