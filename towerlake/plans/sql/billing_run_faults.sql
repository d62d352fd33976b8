-- needs: bill_history, live_subscribers
WITH following AS (
  SELECT *, lead(bill_id) OVER w AS next_bill_id, lead(bill_date) OVER w AS next_bill_date,
         lead(amount) OVER w AS next_amount
  FROM bill_history WHERE bill_date < TIMESTAMP '${as_of}'
  WINDOW w AS (PARTITION BY subscriber_id ORDER BY bill_date, bill_id)
)
SELECT subscriber_id, bill_id, 'double' AS finding, bill_date, next_bill_id, next_bill_date,
       CAST(next_amount AS DECIMAL(12,2)) AS amount
FROM following WHERE next_bill_date <= bill_date + INTERVAL 24 HOUR
UNION ALL
SELECT subscriber_id, bill_id, 'missed', bill_date, next_bill_id, next_bill_date, amount
FROM following WHERE next_bill_date >= bill_date + INTERVAL 59 DAY
UNION ALL
SELECT subscriber_id, bill_id, 'stopped', bill_date, NULL, NULL, amount
FROM following
WHERE next_bill_id IS NULL AND bill_date <= TIMESTAMP '${as_of}' - INTERVAL 59 DAY
  AND subscriber_id IN (SELECT subscriber_id FROM live_subscribers WHERE status = 'active')
