-- needs: silver_all
SELECT * FROM silver_all WHERE call_date = DATE '${run_date}'
