SELECT record_id, attempt, batch_id, route, reason FROM routed
