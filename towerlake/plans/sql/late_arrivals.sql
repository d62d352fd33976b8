-- needs: accepted_calls
SELECT CAST(call_start AS DATE) AS call_date, count(*) AS total_calls,
       count(*) FILTER (WHERE CAST(broker_ts AS DATE) > CAST(call_start AS DATE)) AS late_calls,
       CAST(max(floor((epoch_us(broker_ts) - epoch_us(call_start)) / 1e6)) AS BIGINT) AS max_delay_sec
FROM accepted_calls WHERE call_start IS NOT NULL GROUP BY 1
