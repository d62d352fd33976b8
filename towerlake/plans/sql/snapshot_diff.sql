SELECT coalesce(n.subscriber_id, o.subscriber_id) AS subscriber_id,
       CASE WHEN o.subscriber_id IS NULL THEN 'c' WHEN n.subscriber_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.name, n.phone_number, n.plan_type, n.region, n.join_date, n.status,
       TIMESTAMP '${new_at}' AS ts_ms
FROM (SELECT * FROM subscriber_snapshot WHERE timezone('UTC', snapshot_at) = TIMESTAMP '${old_at}') o
FULL OUTER JOIN (SELECT * FROM subscriber_snapshot WHERE timezone('UTC', snapshot_at) = TIMESTAMP '${new_at}') n
  ON o.subscriber_id = n.subscriber_id
WHERE o.subscriber_id IS NULL OR n.subscriber_id IS NULL
   OR row(o.name, o.phone_number, o.plan_type, o.region, o.join_date, o.status)
      IS DISTINCT FROM row(n.name, n.phone_number, n.plan_type, n.region, n.join_date, n.status)
