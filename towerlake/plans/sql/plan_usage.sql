-- needs: silver_all
SELECT plan_type, call_type, count(*) AS calls, CAST(sum(duration_sec) AS BIGINT) AS total_seconds,
       count(DISTINCT subscribers_id) AS unique_subscribers
FROM silver_all GROUP BY plan_type, call_type
