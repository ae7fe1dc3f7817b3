WITH changes AS (
    SELECT *, lead(logged_at) OVER lane AS next_at, count(*) FILTER (kind = 'open') OVER lane AS n_opens
    FROM log_rows
    WHERE kind IN ('open', 'down')
    WINDOW lane AS (PARTITION BY stream_id ORDER BY seq)
), outages AS (
    SELECT stream_id, min(seq) AS first_seq, first(logged_at ORDER BY seq) AS started_at,
           first(next_at ORDER BY seq DESC) AS ended_at, count(*) AS n_failed_reconnects
    FROM changes
    WHERE kind = 'down'
    GROUP BY stream_id, n_opens
)
SELECT *, n_failed_reconnects > 5 AS beyond_recovery,
       (SELECT count(*) FROM pulls p
        WHERE p.stream_id = o.stream_id AND p.pulled_at >= o.started_at
          AND (o.ended_at IS NULL OR p.pulled_at < o.ended_at)) AS n_bounced
FROM outages o
