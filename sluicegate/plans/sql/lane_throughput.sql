WITH seconds AS (
    SELECT stream_id, to_timestamp(floor(epoch(logged_at))) AS started_at, count(*) AS n,
           coalesce(sum(n_records), 0)::BIGINT AS records, coalesce(sum(n_bytes), 0)::BIGINT AS bytes
    FROM log_rows
    WHERE kind = 'send'
    GROUP BY ALL
)
SELECT stream_id, sum(n)::BIGINT AS n_batches, sum(records)::BIGINT AS total_records,
       sum(bytes)::BIGINT AS total_bytes, count(*) AS active_seconds, max(bytes) AS peak_bytes,
       first(started_at ORDER BY bytes DESC, started_at) AS peak_second,
       first(records ORDER BY bytes DESC, started_at) AS peak_records,
       sum(records) / sum(n) AS mean_batch_records
FROM seconds
GROUP BY stream_id
