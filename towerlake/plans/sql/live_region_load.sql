-- needs: accepted_calls, current_towers
SELECT t.region AS tower_region, w.window_start, w.window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS calls, CAST(sum(c.duration_sec) AS BIGINT) AS total_seconds
FROM accepted_calls c
JOIN current_towers t ON c.tower_id = t.tower_id
CROSS JOIN LATERAL (
  SELECT time_bucket(INTERVAL 5 MINUTE, c.call_start) - INTERVAL (5 * k) MINUTE AS window_start
  FROM range(3) r(k)) w
WHERE c.call_start IS NOT NULL
GROUP BY 1, 2, 3
