WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY collection ORDER BY update_ts, id) AS place,
           row_number() OVER (PARTITION BY collection, update_ts ORDER BY id DESC) - 1 AS later_ties
    FROM ${all_feeds}
    WHERE update_ts > TIMESTAMP '2022-01-01'
)
SELECT collection, (place - 1) // 10000 + 1 AS batch_no,
       min(update_ts) AS first_ts, max(update_ts) AS last_ts, arg_max(id, place) AS last_id,
       count(*) AS row_count, count(DISTINCT object_id) AS document_count,
       arg_max(later_ties, place) AS ties_left
FROM placed
GROUP BY ALL
