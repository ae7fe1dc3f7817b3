WITH grouped AS (
    SELECT stream_id, DATE '1970-01-01' + floor(epoch(logged_at) / 86400)::INT AS send_day,
           count(*) AS n_sends, count(ack_us) AS n_acked,
           list(ack_us ORDER BY ack_us) FILTER (ack_us IS NOT NULL) AS delays
    FROM sends
    WHERE offset_id IS NOT NULL
    GROUP BY stream_id, send_day
)
SELECT * EXCLUDE (delays), delays[ceil(0.5 * n_acked)::BIGINT] AS p50_us,
       delays[ceil(0.95 * n_acked)::BIGINT] AS p95_us, delays[-1] AS max_us,
       coalesce(p50_us <= 200000 AND p95_us <= 500000, false) AS meets_target
FROM grouped
