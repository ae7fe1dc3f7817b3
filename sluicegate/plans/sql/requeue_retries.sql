SELECT record_id, attempt,
       CASE WHEN attempt < 5 THEN 'again' ELSE 'retries_exhausted' END AS action,
       CASE WHEN attempt < 5 THEN attempt + 1 END AS next_attempt,
       CASE WHEN attempt < 5 THEN pulled_at + INTERVAL 3 SECOND END AS due_at
FROM routed
JOIN (SELECT record_id, max(attempt) AS attempt FROM queued GROUP BY record_id)
    USING (record_id, attempt)
WHERE route = 'retry'
