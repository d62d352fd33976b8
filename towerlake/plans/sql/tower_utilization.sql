-- needs: silver_all, current_towers
SELECT d.call_date, d.tower_id, d.tower_region, CAST(coalesce(p.peak, 0) AS INTEGER) AS peak_concurrent,
       t.capacity, CASE WHEN t.capacity = 0 THEN NULL ELSE coalesce(p.peak, 0) / t.capacity END AS utilization
FROM (SELECT DISTINCT call_date, tower_id, tower_region FROM silver_all) d
JOIN current_towers t ON d.tower_id = t.tower_id
LEFT JOIN (
  SELECT call_date, tower_id, max(active) AS peak FROM (
    SELECT call_date, tower_id, sum(delta) OVER (PARTITION BY call_date, tower_id ORDER BY t
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active
    FROM (SELECT call_date, tower_id, t, sum(delta) AS delta FROM (
            SELECT call_date, tower_id, call_start AS t, 1 AS delta FROM silver_all WHERE call_end > call_start
            UNION ALL
            SELECT call_date, tower_id, call_end, -1 FROM silver_all WHERE call_end > call_start)
          GROUP BY 1, 2, 3))
  GROUP BY 1, 2) p ON d.call_date = p.call_date AND d.tower_id = p.tower_id
