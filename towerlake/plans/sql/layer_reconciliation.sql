-- needs: accepted_calls, current_subscribers, current_towers, silver_all, gold_all
SELECT b.call_date, b.bronze_calls, coalesce(s.n, 0) AS silver_calls,
       CAST(coalesce(g.n, 0) AS BIGINT) AS gold_calls, b.no_start, b.bad_call_id,
       b.unknown_subscriber, b.unknown_tower
FROM (
  SELECT call_date, count(*) AS bronze_calls,
         count(*) FILTER (WHERE cause = 1) AS no_start,
         count(*) FILTER (WHERE cause = 2) AS bad_call_id,
         count(*) FILTER (WHERE cause = 3) AS unknown_subscriber,
         count(*) FILTER (WHERE cause = 4) AS unknown_tower
  FROM (
    SELECT CAST(call_start AS DATE) AS call_date,
           CASE WHEN call_start IS NULL THEN 1
                WHEN NOT regexp_full_match(call_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                  THEN 2
                WHEN subscribers_id NOT IN (SELECT subscriber_id FROM current_subscribers) THEN 3
                WHEN tower_id NOT IN (SELECT tower_id FROM current_towers) THEN 4 END AS cause
    FROM accepted_calls)
  GROUP BY 1) b
LEFT JOIN (SELECT call_date, count(*) AS n FROM silver_all GROUP BY 1) s
  ON s.call_date = b.call_date
LEFT JOIN (SELECT call_date, sum(total_calls) AS n FROM gold_all GROUP BY 1) g
  ON g.call_date = b.call_date
