-- needs: subscriber_changes, tower_changes, bill_changes, change_deletes
WITH events AS (
  SELECT 'subscribers' AS source_table, partition_id, msg_offset, subscriber_id AS source_id,
         false AS is_delete, ts_ms FROM subscriber_changes
  UNION ALL
  SELECT 'cell_towers', partition_id, msg_offset, tower_id, false, ts_ms FROM tower_changes
  UNION ALL
  SELECT 'billing_events', partition_id, msg_offset, bill_id, false, ts_ms FROM bill_changes
  UNION ALL
  SELECT split_part(topic, '.', 3), partition_id, msg_offset, key_id, true, ts_ms
  FROM change_deletes WHERE key_id IS NOT NULL),
later AS (
  SELECT *, ts_ms >= TIMESTAMP '${keep_from}' AS late,
         count(*) FILTER (WHERE NOT is_delete AND ts_ms < TIMESTAMP '${keep_from}') OVER after AS images_after,
         count(*) FILTER (WHERE is_delete AND ts_ms < TIMESTAMP '${keep_from}') OVER after AS deletes_after,
         count(*) FILTER (WHERE NOT is_delete AND ts_ms < TIMESTAMP '${keep_from}') OVER before AS images_before
  FROM events
  WINDOW after AS (PARTITION BY source_table, source_id ORDER BY ts_ms, msg_offset
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
         before AS (PARTITION BY source_table, source_id ORDER BY ts_ms, msg_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source_table, partition_id, msg_offset, source_id, is_delete, ts_ms FROM later
WHERE late OR images_after = 0 AND (NOT is_delete OR deletes_after = 0 AND images_before > 0)
