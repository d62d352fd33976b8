-- needs: accepted_calls, current_subscribers, current_towers
SELECT CAST(call_start AS DATE) AS call_date, reason, count(*) AS calls,
       count(DISTINCT subscribers_id) AS subscribers
FROM (
  SELECT c.*, CASE
      WHEN s.subscriber_id IS NULL AND t.tower_id IS NULL THEN 'both'
      WHEN s.subscriber_id IS NULL THEN 'unknown_subscriber'
      WHEN t.tower_id IS NULL THEN 'unknown_tower' END AS reason
  FROM accepted_calls c
  LEFT JOIN current_subscribers s ON c.subscribers_id = s.subscriber_id
  LEFT JOIN current_towers t ON c.tower_id = t.tower_id
  WHERE c.call_start IS NOT NULL)
WHERE reason IS NOT NULL
GROUP BY 1, 2
