-- Distinct call messages with the landing rules applied (DuckDB dialect).
SELECT partition_id, msg_offset, timezone('UTC', broker_ts) AS broker_ts, payload,
  CASE
    WHEN payload IS NULL OR length(payload) = 0 THEN 'empty'
    WHEN j IS NULL THEN 'malformed'
    WHEN NOT ((json_type(j, '$.subscribers_id') IS NULL OR json_type(j, '$.subscribers_id') = 'NULL' OR (json_type(j, '$.subscribers_id') IN ('UBIGINT', 'BIGINT') AND try_cast(j->>'$.subscribers_id' AS INTEGER) IS NOT NULL)) AND (json_type(j, '$.duration_sec') IS NULL OR json_type(j, '$.duration_sec') = 'NULL' OR (json_type(j, '$.duration_sec') IN ('UBIGINT', 'BIGINT') AND try_cast(j->>'$.duration_sec' AS INTEGER) IS NOT NULL)) AND (json_type(j, '$.tower_id') IS NULL OR json_type(j, '$.tower_id') = 'NULL' OR (json_type(j, '$.tower_id') IN ('UBIGINT', 'BIGINT') AND try_cast(j->>'$.tower_id' AS INTEGER) IS NOT NULL)))
      THEN 'bad_number'
  END AS reject_reason,
  CASE WHEN coalesce(j->>'$.call_id', '') = '' THEN 'NULL' ELSE j->>'$.call_id' END AS call_id,
  coalesce(try_cast(j->>'$.subscribers_id' AS INTEGER), 0) AS subscribers_id,
  date_trunc('second', try_cast(j->>'$.call_start' AS TIMESTAMP)) AS call_start,
  date_trunc('second', try_cast(j->>'$.call_end' AS TIMESTAMP)) AS call_end,
  coalesce(try_cast(j->>'$.duration_sec' AS INTEGER), 0) AS duration_sec,
  nullif(j->>'$.call_type', '') AS call_type,
  coalesce(try_cast(j->>'$.tower_id' AS INTEGER), 0) AS tower_id
FROM (
  SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'OBJECT'
                 THEN payload::JSON END AS j
  FROM (SELECT DISTINCT ON (topic, partition_id, msg_offset) * FROM cdr_feed)
)
