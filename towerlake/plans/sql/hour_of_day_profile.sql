-- needs: silver_all
SELECT tower_region, CAST(hour(call_start) AS INTEGER) AS hour_of_day, count(*) AS calls,
       count(*) / (SELECT count(DISTINCT call_date) FROM silver_all) AS avg_calls_per_day
FROM silver_all GROUP BY 1, 2
