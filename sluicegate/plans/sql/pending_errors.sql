SELECT stream_id, seq, surfaced_error, error_seq FROM triggers
