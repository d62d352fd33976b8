-- needs: live_subscribers, silver_all, current_bills
SELECT l.subscriber_id, l.plan_type, l.region, l.status,
       coalesce(u.calls, 0) AS calls, coalesce(u.total_seconds, 0) AS total_seconds, u.last_call,
       CAST(coalesce(b.billed, 0) AS DECIMAL(22,2)) AS billed_amount,
       CAST(coalesce(b.unpaid, 0) AS DECIMAL(22,2)) AS unpaid_amount
FROM live_subscribers l
LEFT JOIN (SELECT subscribers_id, count(*) AS calls, CAST(sum(duration_sec) AS BIGINT) AS total_seconds,
                  max(call_start) AS last_call FROM silver_all GROUP BY 1) u
  ON l.subscriber_id = u.subscribers_id
LEFT JOIN (SELECT subscriber_id, sum(amount) AS billed,
                  sum(amount) FILTER (WHERE status IS DISTINCT FROM 'paid') AS unpaid
           FROM current_bills GROUP BY 1) b
  ON l.subscriber_id = b.subscriber_id
