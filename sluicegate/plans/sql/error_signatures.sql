SELECT kind, root.error_class AS root_class,
       regexp_replace(root.message, '[0-9]+', '#', 'g') AS signature,
       count(*) AS n_errors, count(DISTINCT stream_id) AS n_lanes,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM log_rows
WHERE kind IN ('error', 'async_error', 'down')
GROUP BY ALL
