WITH waits AS (
    SELECT m.*, p.pulled_at FROM queued m LEFT JOIN pulls p USING (record_id, attempt)
), depths AS (
    SELECT *,
           (SELECT count(*) FROM waits o
            WHERE o.stream_id = w.stream_id AND o.arrived_at <= w.arrived_at
              AND (o.pulled_at IS NULL OR o.pulled_at > w.arrived_at)) AS depth
    FROM waits w
)
SELECT stream_id, arrival_day, count(*) AS n_arrived,
       count(*) FILTER (pulled_at IS NULL) AS n_never_pulled, max(depth) AS peak_depth,
       first(arrived_at ORDER BY depth DESC, arrived_at) AS peak_at
FROM depths
GROUP BY stream_id, arrival_day
