SELECT stream_id, seq, channel_id, inflight, max_inflight, inflight >= max_inflight AS at_limit
FROM backlog
