SELECT subscriber_id, coalesce(name, 'NULL') AS name, coalesce(phone_number, 'NULL') AS phone_number,
       coalesce(plan_type, 'NULL') AS plan_type, coalesce(region, 'NULL') AS region, join_date,
       coalesce(status, 'NULL') AS status, 'r' AS op, TIMESTAMP '${snapshot_at}' AS ts_ms
FROM subscriber_snapshot
WHERE timezone('UTC', snapshot_at) = TIMESTAMP '${snapshot_at}'
