-- needs: silver_all
SELECT tower_id AS from_tower, next_tower AS to_tower, count(*) AS handovers,
       count(DISTINCT subscribers_id) AS subscribers
FROM (
  SELECT subscribers_id, call_start, tower_id,
         lead(call_start) OVER w AS next_start, lead(tower_id) OVER w AS next_tower
  FROM silver_all
  WINDOW w AS (PARTITION BY subscribers_id ORDER BY call_start, call_id, tower_id, duration_sec))
WHERE next_tower IS NOT NULL AND next_tower <> tower_id
  AND epoch(next_start) - epoch(call_start) <= 3600
GROUP BY 1, 2
