WITH judged AS (
    SELECT *, coalesce(answer_us <= timeout_s * 1000000, false) AS in_time
    FROM (SELECT *, unnest([1, 5, 30, 60]) AS timeout_s FROM sends WHERE offset_id IS NOT NULL)
)
SELECT stream_id, timeout_s,
       count(*) FILTER (in_time AND answer = 'success') AS n_acked,
       count(*) FILTER (in_time AND answer <> 'success') AS n_errors,
       count(*) FILTER (NOT in_time) AS n_timed_out,
       count(acked_at) FILTER (NOT in_time) AS n_needless,
       coalesce(sum(n_records) FILTER (NOT in_time AND acked_at IS NOT NULL), 0)::BIGINT
           AS records_doubled
FROM judged
GROUP BY stream_id, timeout_s
