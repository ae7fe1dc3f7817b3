-- Every row of the queue with its size and screen verdict. The shape is read from the bytes in hex.
measured AS (
    SELECT *,
           coalesce(octet_length(content), 0) AS size_bytes,
           coalesce(regexp_full_match(hex(content),
               '([01].|20)*(7B(..)*7D|5B(..)*5D)([01].|20)*'), false) AS json_shaped,
           DATE '1970-01-01' + floor(epoch(arrived_at) / 86400)::INT AS arrival_day
    FROM messages
),
screened AS (
    SELECT *,
           CASE WHEN size_bytes > 1048576 THEN 'oversize'
                WHEN NOT json_shaped THEN 'not_json' END AS screen_fault
    FROM measured
),
-- Each message once.
queued AS (
    SELECT DISTINCT record_id, attempt, stream_id, arrived_at, arrival_day, size_bytes, screen_fault
    FROM screened
),
-- Each log row once, with its root cause.
log_rows AS (
    SELECT *,
           coalesce(list_filter(causes,
               lambda cause: cause.error_class IS DISTINCT FROM 'CompletionException')[1],
               causes[-1]) AS root
    FROM (SELECT DISTINCT * FROM delivery_log)
),
-- Each send with its earliest ack, its first answer and its outcome at a timeout of 30 seconds.
answered AS (
    SELECT s.*,
           min(a.logged_at) OVER per_send AS answered_at,
           min(a.logged_at) FILTER (a.kind = 'ack') OVER per_send AS acked_at,
           CASE WHEN a.kind = 'ack' THEN 'success'
                WHEN a.root.error_class = 'NonRetriableException' THEN 'non_retriable'
                WHEN a.kind = 'error' THEN 'transient' END AS answer
    FROM log_rows s
    LEFT JOIN (SELECT * FROM log_rows WHERE kind IN ('ack', 'error')) a
           ON (a.stream_id = s.stream_id AND a.channel_id = s.channel_id AND a.offset_id = s.offset_id)
    WHERE s.kind = 'send'
    WINDOW per_send AS (PARTITION BY s.stream_id, s.seq)
    QUALIFY row_number() OVER (PARTITION BY s.stream_id, s.seq ORDER BY a.logged_at, a.seq) = 1
),
sends AS (
    SELECT *,
           epoch_us(acked_at) - epoch_us(logged_at) AS ack_us,
           epoch_us(answered_at) - epoch_us(logged_at) AS answer_us,
           CASE WHEN offset_id IS NULL THEN 'success'
                WHEN epoch_us(answered_at) - epoch_us(logged_at) <= 30000000 THEN answer
                ELSE 'ack_timeout' END AS outcome
    FROM answered
),
-- Each pull with the state of its lane and with its batch's first send.
lane_pulls AS (
    SELECT p.*, c.kind AS lane_state, c.logged_at AS state_since
    FROM pulls p
    LEFT JOIN (SELECT * FROM log_rows WHERE kind IN ('open', 'down')) c
           ON c.stream_id = p.stream_id AND c.logged_at <= p.pulled_at
    QUALIFY row_number() OVER (PARTITION BY p.record_id, p.attempt
                               ORDER BY c.logged_at DESC, c.seq DESC) = 1
),
sent_pulls AS (
    SELECT p.*, s.seq IS NOT NULL AS has_send, s.offset_id, s.acked_at, s.ack_us, s.outcome
    FROM lane_pulls p
    LEFT JOIN sends s ON s.stream_id = p.stream_id AND s.batch_id = p.batch_id
    QUALIFY row_number() OVER (PARTITION BY p.record_id, p.attempt ORDER BY s.seq) = 1
),
-- Each pulled message with its reason and route.
pulled AS (
    SELECT p.*, m.size_bytes, m.screen_fault,
           CASE WHEN p.lane_state = 'down' THEN 'sink_unavailable'
                WHEN m.screen_fault IS NOT NULL THEN m.screen_fault
                WHEN NOT p.has_send THEN 'transient'
                ELSE nullif(p.outcome, 'success') END AS reason
    FROM sent_pulls p JOIN queued m USING (record_id, attempt)
),
routed AS (
    SELECT *,
           CASE WHEN reason IS NULL THEN 'success'
                WHEN reason IN ('sink_unavailable', 'transient', 'ack_timeout') THEN 'retry'
                ELSE 'failure' END AS route
    FROM pulled
),
-- Each send and ack with the channel's backlog after it.
backlog AS (
    SELECT l.*,
           greatest(coalesce(max(offset_id) FILTER (kind = 'send') OVER so_far, -1)
                  - coalesce(max(offset_id) FILTER (kind = 'ack') OVER so_far, -1), 0) AS inflight,
           coalesce(c.max_inflight, 10000) AS max_inflight
    FROM log_rows l LEFT JOIN channels c ON c.channel_id = l.channel_id
    WHERE kind IN ('send', 'ack') AND l.channel_id IS NOT NULL AND offset_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY l.stream_id, l.channel_id ORDER BY seq)
),
-- Each trigger with the row that last touched the pending error.
triggers AS (
    SELECT stream_id, seq, logged_at,
           lag(CASE WHEN kind = 'async_error'
                    THEN 'offset=' || coalesce(offset_id::VARCHAR, 'null') || ': '
                         || coalesce(causes[1].message, 'null') END) OVER lane AS surfaced_error,
           lag(CASE WHEN kind = 'async_error' THEN seq END) OVER lane AS error_seq
    FROM log_rows
    WHERE kind IN ('open', 'ack', 'async_error', 'trigger')
    WINDOW lane AS (PARTITION BY stream_id ORDER BY seq)
    QUALIFY kind = 'trigger'
)
