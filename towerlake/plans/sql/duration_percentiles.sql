-- needs: silver_all
SELECT call_date, tower_id, count(*) AS calls,
  min(duration_sec) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_sec,
  min(duration_sec) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_sec,
  min(duration_sec) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_sec
FROM (SELECT call_date, tower_id, duration_sec,
             row_number() OVER (PARTITION BY call_date, tower_id ORDER BY duration_sec) AS rn,
             count(*) OVER (PARTITION BY call_date, tower_id) AS n
      FROM silver_all)
GROUP BY call_date, tower_id
