SELECT record_id, attempt, batch_id, lane_state, state_since,
       CASE WHEN lane_state = 'down' THEN 'retry' END AS route,
       CASE WHEN lane_state = 'down' THEN 'sink_unavailable' END AS reason
FROM lane_pulls
