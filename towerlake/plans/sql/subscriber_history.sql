-- needs: subscriber_changes, change_deletes
SELECT subscriber_id, msg_offset AS version_offset, name, phone_number, plan_type, region, join_date, status,
       ts_ms AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, lead(ts_ms) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset, partition_id) AS valid_to
  FROM (
    SELECT * FROM (
      SELECT *,
        lag(deleted) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset, partition_id) AS prev_deleted,
        lag(row(name, phone_number, plan_type, region, join_date, status)) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset, partition_id) AS prev_attrs
      FROM (
        SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, ts_ms, msg_offset, partition_id, false AS deleted FROM subscriber_changes
        UNION ALL
        SELECT key_id, NULL, NULL, NULL, NULL, NULL, NULL, ts_ms, msg_offset, partition_id, true
        FROM change_deletes WHERE topic = 'telecom.public.subscribers' AND key_id IS NOT NULL
      ) events
    ) ordered
    WHERE deleted OR prev_deleted IS NULL OR prev_deleted
       OR prev_attrs IS DISTINCT FROM row(name, phone_number, plan_type, region, join_date, status)
  ) kept
) versions
WHERE NOT deleted
