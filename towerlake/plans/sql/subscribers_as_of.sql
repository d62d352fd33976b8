-- needs: subscriber_changes
SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, op, ts_ms
FROM subscriber_changes
WHERE ts_ms < TIMESTAMP '${as_of}'
QUALIFY row_number() OVER (PARTITION BY subscriber_id
                           ORDER BY ts_ms DESC, msg_offset DESC, partition_id DESC) = 1
