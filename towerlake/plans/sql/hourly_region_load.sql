-- needs: silver_all
SELECT tower_region, date_trunc('hour', call_start) AS call_hour, count(*) AS calls,
       CAST(sum(duration_sec) AS BIGINT) AS total_seconds,
       count(DISTINCT subscribers_id) AS unique_subscribers, count(DISTINCT tower_id) AS active_towers
FROM silver_all GROUP BY 1, 2
