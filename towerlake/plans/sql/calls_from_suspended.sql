-- needs: accepted_calls, subscriber_history, tower_history
SELECT c.subscribers_id, s.status, count(*) AS calls, CAST(sum(c.duration_sec) AS BIGINT) AS total_seconds,
       min(c.call_start) AS first_call, max(c.call_start) AS last_call
FROM accepted_calls c
JOIN subscriber_history s ON c.subscribers_id = s.subscriber_id
  AND s.valid_from <= c.call_start AND (s.valid_to IS NULL OR c.call_start < s.valid_to)
JOIN tower_history t ON c.tower_id = t.tower_id
  AND t.valid_from <= c.call_start AND (t.valid_to IS NULL OR c.call_start < t.valid_to)
WHERE c.call_start IS NOT NULL AND s.status IS DISTINCT FROM 'active'
  AND regexp_full_match(c.call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
GROUP BY 1, 2
