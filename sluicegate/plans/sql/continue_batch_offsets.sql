WITH numbered AS (
    SELECT *,
           (row_number() OVER (PARTITION BY stream_id, arrival_day
                               ORDER BY arrived_at, record_id, attempt) - 1) // 100 AS batch_of_day,
           count(*) FILTER (screen_fault IS NULL)
               OVER (PARTITION BY stream_id ORDER BY arrived_at, record_id, attempt) - 1 AS offset_no
    FROM queued
)
SELECT stream_id,
       row_number() OVER (PARTITION BY stream_id ORDER BY arrival_day, batch_of_day) - 1 AS batch_no,
       arrival_day AS run_day, count(*) AS n_pulled,
       count(*) FILTER (screen_fault IS NULL) AS n_sent,
       max(offset_no) FILTER (screen_fault IS NULL) AS last_offset
FROM numbered
GROUP BY stream_id, arrival_day, batch_of_day
