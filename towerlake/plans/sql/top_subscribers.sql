-- needs: silver_all
SELECT call_date, CAST(rank AS INTEGER) AS rank, subscribers_id, total_seconds, calls
FROM (SELECT *, row_number() OVER (PARTITION BY call_date
                                   ORDER BY total_seconds DESC, subscribers_id) AS rank
      FROM (SELECT call_date, subscribers_id, CAST(sum(duration_sec) AS BIGINT) AS total_seconds,
                   count(*) AS calls
            FROM silver_all GROUP BY 1, 2))
WHERE rank <= 20
