-- needs: subscriber_changes
SELECT partition_id, msg_offset, subscriber_id, name, phone_number, plan_type, region, join_date, status, op, ts_ms FROM subscriber_changes
