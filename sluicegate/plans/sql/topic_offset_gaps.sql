SELECT topic, partition_no, lag(offset_no) OVER archive + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS n_missing,
       lag(produced_at) OVER archive AS before_at, produced_at AS after_at
FROM (SELECT DISTINCT topic, partition_no, offset_no, produced_at FROM topic_records)
WINDOW archive AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
