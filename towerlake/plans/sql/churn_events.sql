-- needs: subscriber_history, change_deletes
SELECT event_date, region, CAST(sum(deactivation) AS BIGINT) AS deactivations,
       CAST(sum(deletion) AS BIGINT) AS deletions
FROM (
  SELECT CAST(valid_from AS DATE) AS event_date, prev_region AS region, 1 AS deactivation, 0 AS deletion
  FROM (SELECT *, lag(status) OVER w AS prev_status, lag(region) OVER w AS prev_region,
               lag(version_offset) OVER w AS prev_version
        FROM subscriber_history WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from, version_offset))
  WHERE prev_version IS NOT NULL AND prev_status = 'active' AND status IS DISTINCT FROM 'active'
  UNION ALL
  SELECT CAST(ev_at AS DATE), prev_region, 0, 1
  FROM (SELECT *, lag(region) OVER (PARTITION BY subscriber_id ORDER BY ev_at, ev_off) AS prev_region
        FROM (SELECT subscriber_id, valid_from AS ev_at, version_offset AS ev_off, region, false AS is_delete
              FROM subscriber_history
              UNION ALL
              SELECT key_id, ts_ms, msg_offset, NULL, true FROM (
                SELECT * FROM change_deletes
                WHERE topic = 'telecom.public.subscribers' AND key_id IS NOT NULL
                  AND key_id IN (SELECT subscriber_id FROM subscriber_history)
                QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY ts_ms, msg_offset, partition_id) = 1)))
  WHERE is_delete)
GROUP BY 1, 2
