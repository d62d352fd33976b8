-- needs: silver_all
SELECT subscribers_id, subscriber_name, plan_type, count(*) AS calls,
       CAST(sum(duration_sec) AS BIGINT) AS total_seconds, count(DISTINCT tower_id) AS towers_used,
       min(call_start) AS first_call, max(call_start) AS last_call
FROM silver_all GROUP BY subscribers_id, subscriber_name, plan_type
