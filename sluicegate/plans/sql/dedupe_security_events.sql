SELECT asset_id, event_type, severity, payload, event_time, count(*) AS n_copies
FROM security_events
GROUP BY ALL
