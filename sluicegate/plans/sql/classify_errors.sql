SELECT stream_id, seq, kind,
       greatest(coalesce(
           list_position(list_transform(causes,
               lambda cause: cause.error_class IS DISTINCT FROM 'CompletionException'), true),
           len(causes), 0) - 1, 0)::INT AS n_wrappers,
       root.error_class AS root_class, root.message AS root_message,
       CASE WHEN kind = 'error' AND root.error_class = 'NonRetriableException' THEN 'failure'
            ELSE 'retry' END AS route
FROM log_rows
WHERE kind IN ('error', 'down')
