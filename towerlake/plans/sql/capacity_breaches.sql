-- needs: silver_all, current_towers
SELECT tower_id, min(t) AS breach_start, min(next_t) FILTER (WHERE NOT over_next) AS breach_end,
       any_value(capacity) AS capacity, CAST(max(active) AS INTEGER) AS peak_concurrent
FROM (
  SELECT *, sum(CASE WHEN over AND NOT prev_over THEN 1 ELSE 0 END)
              OVER (PARTITION BY tower_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no,
         lead(t) OVER (PARTITION BY tower_id ORDER BY t) AS next_t,
         coalesce(lead(over) OVER (PARTITION BY tower_id ORDER BY t), false) AS over_next
  FROM (
    SELECT *, active > capacity AS over, (active - delta) > capacity AS prev_over
    FROM (
      SELECT e.tower_id, e.t, e.delta, c.capacity,
             sum(e.delta) OVER (PARTITION BY e.tower_id ORDER BY e.t
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active
      FROM (SELECT tower_id, t, sum(delta) AS delta FROM (
              SELECT tower_id, call_start AS t, 1 AS delta FROM silver_all WHERE call_end > call_start
              UNION ALL
              SELECT tower_id, call_end, -1 FROM silver_all WHERE call_end > call_start)
            GROUP BY 1, 2) e
      JOIN current_towers c ON e.tower_id = c.tower_id AND c.capacity <> 0)))
WHERE over
GROUP BY tower_id, run_no
