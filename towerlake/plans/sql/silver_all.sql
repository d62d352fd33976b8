-- needs: accepted_calls, current_subscribers, current_towers
SELECT lower(c.call_id) AS call_id, c.subscribers_id, s.name AS subscriber_name, s.plan_type,
       c.call_start, c.call_end, c.duration_sec, c.call_type, c.tower_id,
       t.location AS tower_location, t.region AS tower_region, CAST(c.call_start AS DATE) AS call_date
FROM accepted_calls c
JOIN current_subscribers s ON c.subscribers_id = s.subscriber_id
JOIN current_towers t ON c.tower_id = t.tower_id
WHERE c.call_start IS NOT NULL
  AND regexp_full_match(c.call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
