-- needs: silver_bills
SELECT bill_month, plan_type, count(DISTINCT subscriber_id) AS subscribers,
       CAST(sum(amount) AS DECIMAL(22,2)) AS billed_amount,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT subscriber_id) AS arpu
FROM silver_bills GROUP BY 1, 2
