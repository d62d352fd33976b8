-- needs: silver_all
SELECT d.call_date, d.tower_id, d.tower_region, d.calls, d.total_seconds, d.avg_duration,
       d.unique_subscribers, b.hour AS busy_hour, b.n AS busy_hour_calls
FROM (SELECT call_date, tower_id, tower_region, count(*) AS calls,
             CAST(sum(duration_sec) AS BIGINT) AS total_seconds, avg(duration_sec) AS avg_duration,
             count(DISTINCT subscribers_id) AS unique_subscribers
      FROM silver_all GROUP BY call_date, tower_id, tower_region) d
JOIN (SELECT call_date, tower_id, hour, n FROM (
        SELECT call_date, tower_id, date_trunc('hour', call_start) AS hour, count(*) AS n
        FROM silver_all GROUP BY 1, 2, 3)
      QUALIFY row_number() OVER (PARTITION BY call_date, tower_id ORDER BY n DESC, hour) = 1) b
  ON d.call_date = b.call_date AND d.tower_id = b.tower_id
