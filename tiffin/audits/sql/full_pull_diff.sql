WITH winners AS MATERIALIZED ${listed_winners},
pulls AS (
    SELECT 'couriers' AS entity, load_ts FROM deliverysystem_couriers
    UNION SELECT 'restaurants', load_ts FROM deliverysystem_restaurants
), grid AS (
    SELECT entity, object_id, load_ts, lag(name) OVER by_key AS old_name, name AS new_name,
           count(name) OVER by_key AS times_listed
    FROM pulls
    JOIN (SELECT DISTINCT entity, object_id FROM winners) USING (entity)
    LEFT JOIN winners USING (entity, object_id, load_ts)
    WINDOW by_key AS (PARTITION BY entity, object_id ORDER BY load_ts)
)
SELECT entity, object_id, load_ts,
       CASE WHEN new_name IS NULL THEN 'removed'
            WHEN old_name IS NOT NULL THEN 'renamed'
            WHEN times_listed = 1 THEN 'added'
            ELSE 'returned' END AS change_type,
       old_name, new_name
FROM grid
WHERE old_name IS DISTINCT FROM new_name
