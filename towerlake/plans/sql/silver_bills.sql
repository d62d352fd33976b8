-- needs: current_bills, current_subscribers
SELECT b.bill_id, b.subscriber_id, s.name AS subscriber_name, s.plan_type, s.region, b.amount,
       b.bill_date, b.status, CAST(date_trunc('month', b.bill_date) AS DATE) AS bill_month
FROM current_bills b JOIN current_subscribers s ON b.subscriber_id = s.subscriber_id
