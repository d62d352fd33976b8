-- needs: bill_history, current_subscribers
WITH monthly AS (
  SELECT s.region, CAST(date_trunc('month', b.bill_date) AS DATE) AS bill_month,
         count(*) AS bills, sum(b.amount) AS billed
  FROM bill_history b JOIN current_subscribers s ON b.subscriber_id = s.subscriber_id
  GROUP BY ALL
), region_months AS (
  SELECT r.region, r.first, m.bill_month, coalesce(x.bills, 0) AS bills, coalesce(x.billed, 0) AS billed
  FROM (SELECT region, min(bill_month) AS first FROM monthly GROUP BY region) r
  JOIN (SELECT DISTINCT bill_month FROM monthly) m ON m.bill_month >= r.first
  LEFT JOIN monthly x ON x.region = r.region AND x.bill_month = m.bill_month
), means AS (
  SELECT a.*, CASE WHEN a.bill_month >= a.first + INTERVAL 3 MONTH THEN (
    SELECT CAST(coalesce(sum(billed), 0) AS DOUBLE) / 3 FROM monthly b
    WHERE b.region = a.region AND b.bill_month < a.bill_month
      AND b.bill_month >= a.bill_month - INTERVAL 3 MONTH) END AS trailing_mean
  FROM region_months a
)
SELECT region, bill_month, bills, CAST(billed AS DECIMAL(22,2)) AS billed_amount, trailing_mean,
       CAST(billed AS DOUBLE) / nullif(trailing_mean, 0) AS ratio
FROM means
