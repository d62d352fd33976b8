-- needs: silver_all
SELECT c.subscribers_id, c.call_date, count(*) AS suspect_calls, min(c.call_start) AS first_suspect
FROM silver_all c
WHERE c.subscribers_id <> 0 AND trim(c.tower_region) <> '' AND EXISTS (
  SELECT 1 FROM silver_all o
  WHERE o.subscribers_id = c.subscribers_id AND trim(o.tower_region) <> ''
    AND lower(trim(o.tower_region)) <> lower(trim(c.tower_region))
    AND o.call_start <= c.call_start AND o.call_end > c.call_start)
GROUP BY c.subscribers_id, c.call_date
