-- needs: silver_all
SELECT d.call_date, d.tower_region, d.active,
  (SELECT count(DISTINCT s.subscribers_id) FROM silver_all s
   WHERE s.tower_region = d.tower_region
     AND s.call_date BETWEEN d.call_date - INTERVAL 6 DAY AND d.call_date) AS active_7d
FROM (SELECT call_date, tower_region, count(DISTINCT subscribers_id) AS active
      FROM silver_all GROUP BY 1, 2) d
