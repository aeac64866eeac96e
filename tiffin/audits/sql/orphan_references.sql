WITH current_orders AS MATERIALIZED ${latest_orders},
deliveries AS MATERIALIZED ${ods_deliveries_load},
used AS (
    SELECT 'order_user' AS relation, 'users' AS collection, user_key AS object_id FROM current_orders
    UNION ALL SELECT 'order_restaurant', 'restaurants', restaurant_key FROM current_orders
    UNION ALL SELECT 'delivery_order', 'orders', order_id FROM deliveries
    UNION ALL SELECT 'delivery_courier', 'couriers', courier_id FROM deliveries
    UNION ALL SELECT 'bonus_order', 'orders', order_key FROM ${bonus_transactions}
    UNION ALL SELECT 'account_user', 'users', order_user_id FROM (SELECT DISTINCT * FROM bonussystem_users)
), known AS (
    SELECT collection, object_id FROM ${all_feeds}
    UNION SELECT 'couriers', object_id FROM ${ods_couriers_load}
)
SELECT relation, object_id AS missing_key, count(*) AS row_count
FROM used ANTI JOIN known USING (collection, object_id)
GROUP BY ALL
