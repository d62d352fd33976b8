-- needs: tower_changes
SELECT tower_id, location, capacity, region, op, ts_ms
FROM tower_changes
QUALIFY row_number() OVER (PARTITION BY tower_id
                           ORDER BY ts_ms DESC, msg_offset DESC, partition_id DESC) = 1
