-- needs: accepted_calls
SELECT subscribers_id, min(call_start) AS session_start,
       max(call_start) + INTERVAL 30 MINUTE AS session_end, count(*) AS calls
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY subscribers_id ORDER BY call_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (SELECT *, CASE WHEN lag(call_start) OVER (PARTITION BY subscribers_id ORDER BY call_start) IS NULL
                         OR call_start - lag(call_start) OVER (PARTITION BY subscribers_id ORDER BY call_start)
                            >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
        FROM accepted_calls WHERE call_start IS NOT NULL))
GROUP BY subscribers_id, session_no
