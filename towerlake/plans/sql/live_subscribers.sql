-- needs: subscriber_changes, change_deletes
SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, op, ts_ms
FROM (
  SELECT *, max(CASE WHEN NOT deleted THEN 1 END) OVER (PARTITION BY subscriber_id) AS imaged
  FROM (
    SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, op, ts_ms,
           msg_offset, partition_id, false AS deleted FROM subscriber_changes
    UNION ALL
    SELECT key_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, ts_ms, msg_offset, partition_id, true
    FROM change_deletes WHERE topic = 'telecom.public.subscribers' AND key_id IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY subscriber_id
                             ORDER BY ts_ms DESC, msg_offset DESC, partition_id DESC) = 1
)
WHERE NOT deleted AND imaged = 1
