WITH marked AS (
    SELECT *, lead(logged_at) OVER channel AS next_at,
           count(*) FILTER (inflight < max_inflight) OVER channel AS n_below
    FROM backlog
    WINDOW channel AS (PARTITION BY stream_id, channel_id ORDER BY seq)
)
SELECT stream_id, min(seq) AS first_seq, channel_id, first(logged_at ORDER BY seq) AS started_at,
       first(next_at ORDER BY seq DESC) AS ended_at, max(inflight) AS peak_inflight,
       count(*) FILTER (kind = 'send') AS n_sends
FROM marked
WHERE inflight >= max_inflight
GROUP BY stream_id, channel_id, n_below
