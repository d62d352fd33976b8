-- needs: silver_bills
SELECT bill_month, plan_type, region, count(*) AS bills,
       CAST(sum(amount) AS DECIMAL(22,2)) AS billed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(sum(amount) - coalesce(sum(amount) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(22,2)) AS unpaid_amount
FROM silver_bills GROUP BY 1, 2, 3
