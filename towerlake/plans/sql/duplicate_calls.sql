-- needs: accepted_calls
SELECT lower(call_id) AS call_id, count(*) AS copies, min(broker_ts) AS first_seen,
       max(broker_ts) AS last_seen,
       count(DISTINCT (call_id, subscribers_id, call_start, call_end, duration_sec, call_type, tower_id)) = 1
         AS same_content
FROM accepted_calls WHERE call_id <> 'NULL'
GROUP BY 1 HAVING count(*) >= 2
