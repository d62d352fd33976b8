-- needs: gold_all
SELECT g.tower_region, g.tower_id, g.call_hour, g.total_calls, b.baseline_mean, b.baseline_std,
       CAST(b.baseline_hours AS INTEGER) AS baseline_hours
FROM gold_all g
JOIN LATERAL (
  SELECT avg(CAST(p.total_calls AS DOUBLE)) AS baseline_mean,
         stddev_samp(CAST(p.total_calls AS DOUBLE)) AS baseline_std, count(*) AS baseline_hours
  FROM gold_all p
  WHERE p.tower_id = g.tower_id AND p.call_hour >= g.call_hour - INTERVAL 24 HOUR
    AND p.call_hour < g.call_hour) b ON true
WHERE b.baseline_hours >= 6 AND g.total_calls > b.baseline_mean + 3 * b.baseline_std
