-- needs: silver_all
SELECT subscribers_id, min(call_start) AS session_start, max(call_end_used) AS session_end,
       count(*) AS calls, count(DISTINCT tower_id) AS towers,
       CAST(sum(duration_sec) AS BIGINT) AS total_seconds
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY subscribers_id ORDER BY call_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (
    SELECT *, CASE WHEN prev_end IS NULL OR call_start > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
    FROM (
      SELECT *, max(call_end_used) OVER (PARTITION BY subscribers_id ORDER BY call_start
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM (SELECT *, CASE WHEN call_end IS NULL OR call_end < call_start THEN call_start
                           ELSE call_end END AS call_end_used
            FROM silver_all))))
GROUP BY subscribers_id, session_no
