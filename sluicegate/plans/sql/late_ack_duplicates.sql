SELECT record_id, count(*) AS n_landed, min(attempt) AS first_attempt, max(attempt) AS last_attempt,
       count(*) FILTER (ack_us > 30000000) AS n_late
FROM pulled
WHERE screen_fault IS NULL AND has_send AND (offset_id IS NULL OR acked_at IS NOT NULL)
GROUP BY record_id
HAVING count(*) >= 2
