-- needs: subscriber_changes, change_deletes
SELECT partition_id, msg_offset, subscriber_id,
       CASE WHEN erased THEN 'NULL' ELSE name END AS name,
       CASE WHEN erased THEN 'NULL' ELSE phone_number END AS phone_number,
       plan_type, region, join_date, status, op, ts_ms
FROM (
  SELECT c.*, EXISTS (
    SELECT 1 FROM change_deletes d
    WHERE d.topic = 'telecom.public.subscribers' AND d.key_id = c.subscriber_id
      AND (d.ts_ms > c.ts_ms OR (d.ts_ms = c.ts_ms AND d.msg_offset > c.msg_offset))) AS erased
  FROM subscriber_changes c
)
