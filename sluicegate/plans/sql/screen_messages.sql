SELECT record_id, attempt, size_bytes, size_bytes > 1048576 AS oversize, json_shaped,
       screen_fault AS reason
FROM screened
