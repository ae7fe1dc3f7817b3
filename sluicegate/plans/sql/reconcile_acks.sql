SELECT stream_id, seq, batch_id,
       CASE outcome WHEN 'success' THEN 'success' WHEN 'non_retriable' THEN 'failure'
                    ELSE 'retry' END AS route,
       nullif(outcome, 'success') AS reason, ack_us, coalesce(ack_us > 30000000, false) AS late_ack
FROM sends
