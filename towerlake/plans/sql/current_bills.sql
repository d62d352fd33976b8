-- needs: bill_changes, change_deletes
SELECT bill_id, subscriber_id, amount, bill_date, status, op, ts_ms
FROM (
  SELECT *, max(CASE WHEN NOT deleted THEN 1 END) OVER (PARTITION BY bill_id) AS imaged
  FROM (
    SELECT bill_id, subscriber_id, amount, bill_date, status, op, ts_ms, msg_offset, partition_id,
           false AS deleted FROM bill_changes
    UNION ALL
    SELECT key_id, NULL, NULL, NULL, NULL, NULL, ts_ms, msg_offset, partition_id, true
    FROM change_deletes WHERE topic = 'telecom.public.billing_events' AND key_id IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY bill_id
                             ORDER BY ts_ms DESC, msg_offset DESC, partition_id DESC) = 1
)
WHERE NOT deleted AND imaged = 1
