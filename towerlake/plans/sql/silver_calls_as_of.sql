-- needs: accepted_calls, subscriber_history, tower_history
SELECT lower(c.call_id) AS call_id, c.subscribers_id, s.name AS subscriber_name, s.plan_type,
       c.call_start, c.call_end, c.duration_sec, c.call_type, c.tower_id,
       t.location AS tower_location, t.region AS tower_region, CAST(c.call_start AS DATE) AS call_date
FROM accepted_calls c
JOIN subscriber_history s ON c.subscribers_id = s.subscriber_id
  AND s.valid_from <= c.call_start AND (s.valid_to IS NULL OR c.call_start < s.valid_to)
JOIN tower_history t ON c.tower_id = t.tower_id
  AND t.valid_from <= c.call_start AND (t.valid_to IS NULL OR c.call_start < t.valid_to)
WHERE CAST(c.call_start AS DATE) = DATE '${run_date}'
  AND regexp_full_match(c.call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
