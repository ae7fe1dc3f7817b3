WITH grouped AS (
    SELECT stream_id, outcome, count(*) AS n_batches,
           coalesce(sum(n_records), 0)::BIGINT AS n_records,
           coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
           first(offset_id ORDER BY seq DESC) AS last_offset,
           list(ack_us ORDER BY ack_us) FILTER (ack_us IS NOT NULL) AS delays
    FROM sends
    GROUP BY stream_id, outcome
)
SELECT * EXCLUDE (delays), delays[ceil(0.5 * len(delays))::BIGINT] AS p50_us,
       delays[ceil(0.95 * len(delays))::BIGINT] AS p95_us
FROM grouped
