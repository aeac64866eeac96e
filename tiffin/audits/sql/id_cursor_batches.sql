WITH ids AS (
    SELECT 'events' AS source, 10000 AS size, id FROM bonussystem_events
    UNION SELECT 'users', 1000, id FROM bonussystem_users
    UNION SELECT 'ranks', 10, id FROM bonussystem_ranks
)
SELECT source, batch_no,
       lag(max(id), 1, -1) OVER (PARTITION BY source ORDER BY batch_no) AS cursor_before,
       min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM (SELECT *, (row_number() OVER (PARTITION BY source ORDER BY id) - 1) // size + 1 AS batch_no
      FROM ids WHERE id > -1)
GROUP BY source, batch_no
