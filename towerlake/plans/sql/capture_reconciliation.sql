-- needs: change_decoded, subscriber_changes, change_deletes
WITH committed AS (
  SELECT topic, partition_id, msg_offset FROM change_decoded
  WHERE json_type(j, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT')
    AND epoch_ms(try_cast(j->>'$.source.ts_ms' AS BIGINT)) <= TIMESTAMP '${snapshot_at}'
), events AS (
  SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, ts_ms,
         partition_id, msg_offset, false AS deleted
  FROM subscriber_changes
  UNION ALL
  SELECT key_id, NULL, NULL, NULL, NULL, NULL, NULL, ts_ms, partition_id, msg_offset, true
  FROM change_deletes WHERE topic = 'telecom.public.subscribers' AND key_id IS NOT NULL
), captured AS (
  SELECT * FROM events SEMI JOIN (SELECT * FROM committed WHERE topic = 'telecom.public.subscribers')
  USING (partition_id, msg_offset)
  QUALIFY row_number() OVER (PARTITION BY subscriber_id
                             ORDER BY ts_ms DESC, msg_offset DESC, partition_id DESC) = 1
), source AS (
  SELECT * FROM subscriber_snapshot WHERE timezone('UTC', snapshot_at) = TIMESTAMP '${snapshot_at}'
), compared AS (
  SELECT coalesce(s.subscriber_id, c.subscriber_id) AS subscriber_id,
    CASE WHEN c.subscriber_id IS NULL THEN 'not_captured'
         WHEN s.subscriber_id IS NULL THEN 'not_in_source' ELSE 'differs' END AS finding,
    list_filter([
      CASE WHEN coalesce(nullif(s.name, ''), 'NULL') <> c.name THEN 'name' END,
      CASE WHEN coalesce(nullif(s.phone_number, ''), 'NULL') <> c.phone_number THEN 'phone_number' END,
      CASE WHEN coalesce(nullif(s.plan_type, ''), 'NULL') <> c.plan_type THEN 'plan_type' END,
      CASE WHEN coalesce(nullif(s.region, ''), 'NULL') <> c.region THEN 'region' END,
      CASE WHEN s.join_date IS DISTINCT FROM c.join_date THEN 'join_date' END,
      CASE WHEN coalesce(nullif(s.status, ''), 'NULL') <> c.status THEN 'status' END
    ], lambda x: x IS NOT NULL) AS fields
  FROM source s FULL JOIN (SELECT * FROM captured WHERE NOT deleted) c
    ON s.subscriber_id = c.subscriber_id
)
SELECT CAST(subscriber_id AS BIGINT) AS subscriber_id, finding,
       CASE WHEN finding = 'differs' THEN fields END AS fields
FROM compared WHERE finding <> 'differs' OR len(fields) > 0
