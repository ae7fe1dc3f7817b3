WITH numbered AS (
    SELECT *, (row_number() OVER lane - 1) // 100 AS batch_no,
           count(*) FILTER (screen_fault IS NULL) OVER lane - 1 AS offset_no
    FROM queued
    WINDOW lane AS (PARTITION BY stream_id ORDER BY arrived_at, record_id, attempt)
)
SELECT stream_id, batch_no, count(*) AS n_pulled,
       count(*) FILTER (screen_fault IS NULL) AS n_sent,
       coalesce(sum(size_bytes) FILTER (screen_fault IS NULL), 0)::BIGINT AS sent_bytes,
       max(offset_no) FILTER (screen_fault IS NULL) AS last_offset,
       max(arrived_at) AS sent_at
FROM numbered
GROUP BY ALL
