-- needs: tower_changes
SELECT partition_id, msg_offset, tower_id, location, capacity, region, op, ts_ms FROM tower_changes
