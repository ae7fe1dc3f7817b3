WITH marked AS (
    SELECT *, coalesce(max(offset_id) FILTER (kind = 'ack')
                           OVER (PARTITION BY stream_id, channel_id), -1) AS last_acked
    FROM log_rows
    WHERE kind IN ('send', 'ack') AND channel_id IS NOT NULL AND offset_id IS NOT NULL
)
SELECT stream_id, channel_id, last_acked, max(offset_id) AS last_sent, count(*) AS n_batches,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       (SELECT min(c.channel_id) FROM channels c WHERE c.recreated_from = m.channel_id) AS replaced_by
FROM marked m
WHERE kind = 'send' AND offset_id > last_acked
GROUP BY stream_id, channel_id, last_acked
