SELECT stream_id, seq, channel_id, offset_id,
       lag(offset_id, 1, -1) OVER (PARTITION BY stream_id, channel_id ORDER BY seq) + n_records
           AS expected_offset,
       offset_id - expected_offset AS n_unaccounted
FROM log_rows
WHERE kind = 'send' AND channel_id IS NOT NULL AND offset_id IS NOT NULL
QUALIFY n_unaccounted <> 0
