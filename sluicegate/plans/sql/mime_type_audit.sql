WITH labelled AS (
    SELECT translate(trim(regexp_extract(attributes['mime.type'], '^[^;]*'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS declared,
           CASE WHEN content IS NULL OR regexp_full_match(hex(content), '([01].|20)*') THEN 'empty'
                WHEN json_shaped THEN 'json'
                WHEN regexp_full_match(hex(content), '([01].|20)*3C(..)*3E([01].|20)*') THEN 'xml'
                ELSE 'other' END AS looks_like,
           size_bytes
    FROM measured
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY attempt) = 1
)
SELECT declared, looks_like, count(*) AS n_messages, sum(size_bytes)::BIGINT AS n_bytes,
       (declared IS NOT DISTINCT FROM 'application/json') <> (looks_like = 'json') AS mislabeled
FROM labelled
GROUP BY declared, looks_like
