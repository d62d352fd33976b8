-- Distinct change messages of the captured topics with envelope and image checks.
SELECT topic, partition_id, msg_offset, timezone('UTC', broker_ts) AS broker_ts, payload, j, a, b,
  coalesce(j->>'$.op', 'None') AS op,
  epoch_ms(try_cast(j->>'$.ts_ms' AS BIGINT)) AS ts_ms,
  CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN coalesce(json_type(j, '$.ts_ms') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'bad_envelope'
    WHEN is_delete THEN NULL
    WHEN json_type(j, '$.after') <> 'OBJECT' THEN 'bad_field'
    WHEN topic = 'telecom.public.subscribers'
         AND NOT ((json_type(a, '$.subscriber_id') IS NULL OR (json_type(a, '$.subscriber_id') <> 'NULL' AND regexp_full_match(a->>'$.subscriber_id', '-?[0-9]+') AND try_cast(a->>'$.subscriber_id' AS INTEGER) IS NOT NULL)) AND (json_type(a, '$.join_date') IS NULL OR (json_type(a, '$.join_date') <> 'NULL' AND regexp_full_match(a->>'$.join_date', '-?[0-9]+') AND try_cast(a->>'$.join_date' AS INTEGER) IS NOT NULL))) THEN 'bad_field'
    WHEN topic = 'telecom.public.cell_towers'
         AND NOT ((json_type(a, '$.tower_id') IS NULL OR (json_type(a, '$.tower_id') <> 'NULL' AND regexp_full_match(a->>'$.tower_id', '-?[0-9]+') AND try_cast(a->>'$.tower_id' AS INTEGER) IS NOT NULL)) AND (json_type(a, '$.capacity') IS NULL OR (json_type(a, '$.capacity') <> 'NULL' AND regexp_full_match(a->>'$.capacity', '-?[0-9]+') AND try_cast(a->>'$.capacity' AS INTEGER) IS NOT NULL))
                  AND coalesce(json_type(a, '$.location'), '') <> 'NULL'
                  AND coalesce(json_type(a, '$.region'), '') <> 'NULL') THEN 'bad_field'
    WHEN topic = 'telecom.public.billing_events'
         AND NOT ((json_type(a, '$.bill_id') IS NULL OR (json_type(a, '$.bill_id') <> 'NULL' AND regexp_full_match(a->>'$.bill_id', '-?[0-9]+') AND try_cast(a->>'$.bill_id' AS INTEGER) IS NOT NULL)) AND (json_type(a, '$.subscriber_id') IS NULL OR (json_type(a, '$.subscriber_id') <> 'NULL' AND regexp_full_match(a->>'$.subscriber_id', '-?[0-9]+') AND try_cast(a->>'$.subscriber_id' AS INTEGER) IS NOT NULL))
                  AND (json_type(a, '$.amount') IS NULL
                       OR try_cast(a->>'$.amount' AS DECIMAL(12,2)) IS NOT NULL)
                  AND json_type(a, '$.bill_date') IS NOT NULL
                  AND (json_type(a, '$.bill_date') IS NULL OR (json_type(a, '$.bill_date') <> 'NULL' AND regexp_full_match(a->>'$.bill_date', '-?[0-9]+') AND try_cast(a->>'$.bill_date' AS BIGINT) IS NOT NULL))) THEN 'bad_field'
  END AS reject_reason,
  is_delete
FROM (
  SELECT *, j->'$.after' AS a, j->'$.before' AS b,
         coalesce(json_type(j, '$.after'), 'NULL') = 'NULL' AS is_delete
  FROM (
    SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'OBJECT'
                   THEN payload::JSON END AS j
    FROM (SELECT DISTINCT ON (topic, partition_id, msg_offset) *
          FROM (SELECT * FROM change_feed UNION ALL SELECT * FROM tower_feed))
    WHERE topic IN ('telecom.public.subscribers', 'telecom.public.cell_towers',
                    'telecom.public.billing_events')
  )
)
