WITH times AS (
    SELECT rtrim(collection, 's') || '_ordersystem_stg' AS workflow_key, update_ts AS reached, load_ts
    FROM ${all_feeds}
    UNION ALL SELECT 'delivery_system_deliveries_stg', load_ts, load_ts FROM deliverysystem_deliveries
    UNION ALL SELECT 'delivery_system_couriers_stg', load_ts, load_ts FROM deliverysystem_couriers
    UNION ALL SELECT 'delivery_system_restaurants_stg', load_ts, load_ts FROM deliverysystem_restaurants
    UNION ALL SELECT unnest(['order', 'restaurant', 'user']) || '_ordersystem_stg',
                     TIMESTAMP '2022-01-01', TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'delivery_system_' || unnest(['deliveries', 'couriers', 'restaurants']) || '_stg',
                     NULL, NULL
), ids AS (
    SELECT 'event' AS source, id, event_ts < TIMESTAMP '2023-02-01' AS is_early FROM bonussystem_events
    UNION ALL SELECT 'user', id, true FROM bonussystem_users
    UNION ALL SELECT 'rank', id, true FROM bonussystem_ranks
    UNION ALL SELECT unnest(['event', 'user', 'rank']), -1, true
)
SELECT workflow_key, 'last_loaded_ts' AS setting_name,
       strftime(max(reached) FILTER (load_ts < TIMESTAMP '2023-02-01'), '%Y-%m-%d %H:%M:%S.%f')
           AS value_run_1,
       strftime(max(reached), '%Y-%m-%d %H:%M:%S.%f') AS value_run_2
FROM times
GROUP BY workflow_key
UNION ALL
SELECT source || '_bonus_system_stg', 'last_loaded_id',
       (max(id) FILTER (is_early))::VARCHAR, max(id)::VARCHAR
FROM ids
GROUP BY source
