-- needs: gold_all
SELECT * FROM gold_all
