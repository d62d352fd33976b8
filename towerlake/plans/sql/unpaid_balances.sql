-- needs: current_bills
SELECT subscriber_id, count(*) AS unpaid_bills, CAST(sum(amount) AS DECIMAL(22,2)) AS unpaid_amount,
       min(bill_date) AS oldest_unpaid
FROM current_bills WHERE status IS DISTINCT FROM 'paid' GROUP BY 1
