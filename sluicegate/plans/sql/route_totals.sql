SELECT route, reason, count(*) AS n_messages, sum(size_bytes)::BIGINT AS n_bytes
FROM routed
GROUP BY route, reason
