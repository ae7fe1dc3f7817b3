WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY stream_id
                                  ORDER BY arrived_at, record_id, attempt) - 1) // 100 AS batch_no
    FROM queued
), batches AS (
    SELECT stream_id, max_bytes, batch_no,
           count(*) FILTER (size_bytes > max_bytes) AS n_oversize,
           coalesce(sum(size_bytes) FILTER (size_bytes > max_bytes), 0) AS oversize_bytes,
           coalesce(sum(size_bytes) FILTER (size_bytes <= max_bytes), 0) AS batch_bytes
    FROM (SELECT *, unnest([1024, 1048576, 5242880])::BIGINT AS max_bytes FROM numbered)
    GROUP BY ALL
)
SELECT stream_id, max_bytes, sum(n_oversize)::BIGINT AS n_oversize,
       sum(oversize_bytes)::BIGINT AS oversize_bytes, max(batch_bytes)::BIGINT AS peak_batch_bytes,
       first(batch_no ORDER BY batch_bytes DESC, batch_no) AS peak_batch_no
FROM batches
GROUP BY stream_id, max_bytes
