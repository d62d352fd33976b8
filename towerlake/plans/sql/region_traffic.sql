-- needs: silver_all
SELECT call_date, tower_region, call_type,
       CAST(grouping(call_date, tower_region, call_type) AS INTEGER) AS level,
       count(*) AS calls, CAST(sum(duration_sec) AS BIGINT) AS total_seconds,
       count(DISTINCT subscribers_id) AS unique_subscribers
FROM silver_all
GROUP BY ROLLUP (call_date, tower_region, call_type)
