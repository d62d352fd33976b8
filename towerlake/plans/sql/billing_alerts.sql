-- needs: current_bills, bill_changes
SELECT f.bill_id, f.subscriber_id, f.amount, f.bill_date, h.history_mean,
       CAST(f.amount AS DOUBLE) / h.history_mean AS ratio
FROM (SELECT * FROM bill_changes
      WHERE op = 'c' AND bill_date >= TIMESTAMP '2026-03-02 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY msg_offset, partition_id) = 1) f
JOIN (SELECT subscriber_id, avg(CAST(amount AS DOUBLE)) AS history_mean FROM current_bills
      WHERE bill_date < TIMESTAMP '2026-03-02 00:00:00' GROUP BY 1) h
  ON f.subscriber_id = h.subscriber_id
WHERE CAST(f.amount AS DOUBLE) > 2 * h.history_mean
