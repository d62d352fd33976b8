-- needs: bill_changes
SELECT p.bill_id, p.subscriber_id, p.amount, u.ts_ms AS unpaid_at, p.ts_ms AS paid_at,
       (epoch_us(p.ts_ms) - epoch_us(u.ts_ms)) / 3.6e9 AS hours_to_pay
FROM (SELECT * FROM bill_changes WHERE status = 'unpaid'
      QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY ts_ms, msg_offset, partition_id) = 1) u
JOIN bill_changes p ON p.bill_id = u.bill_id AND p.status = 'paid'
  AND (p.ts_ms, p.msg_offset, p.partition_id) > (u.ts_ms, u.msg_offset, u.partition_id)
QUALIFY row_number() OVER (PARTITION BY p.bill_id ORDER BY p.ts_ms, p.msg_offset, p.partition_id) = 1
