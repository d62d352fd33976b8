-- needs: current_bills
SELECT bill_id, subscriber_id, coalesce(amount, 0) AS amount, bill_date
FROM (
  SELECT CAST(bill_id AS BIGINT) AS bill_id, CAST(subscriber_id AS BIGINT) AS subscriber_id,
         amount, bill_date
  FROM current_bills
  UNION ALL
  SELECT DISTINCT bill_id, subscriber_id, amount, timezone('UTC', bill_date)
  FROM bill_archive WHERE bill_id NOT IN (SELECT bill_id FROM current_bills)
)
WHERE bill_date IS NOT NULL
