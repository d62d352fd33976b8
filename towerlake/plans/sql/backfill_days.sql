-- needs: gold_all
SELECT * FROM gold_all WHERE call_date BETWEEN DATE '${start}' AND DATE '${end}'
