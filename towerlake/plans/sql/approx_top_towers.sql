-- needs: silver_all
SELECT call_date, tower_id, approx_calls, day_calls FROM (
  SELECT call_date, tower_id, count(*) AS approx_calls,
         CAST(sum(count(*)) OVER (PARTITION BY call_date) AS BIGINT) AS day_calls
  FROM silver_all GROUP BY 1, 2)
WHERE approx_calls >= 0.01 * day_calls
