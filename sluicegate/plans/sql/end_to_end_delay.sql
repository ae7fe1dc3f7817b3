SELECT record_id, min(arrived_at) AS first_arrived_at, count(*) AS n_attempts,
       count(pulled_at) AS n_pulls,
       epoch_us(min(pulled_at)) - epoch_us(min(arrived_at)) AS queue_wait_us,
       min(acked_at) FILTER (screen_fault IS NULL) AS confirmed_at,
       epoch_us(min(acked_at) FILTER (screen_fault IS NULL)) - epoch_us(min(arrived_at)) AS total_us
FROM queued LEFT JOIN sent_pulls USING (record_id, attempt)
GROUP BY record_id
