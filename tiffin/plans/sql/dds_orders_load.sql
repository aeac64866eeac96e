-- All columns but the surrogate.
SELECT order_key, order_status,
       CASE WHEN user_key IN (SELECT object_id FROM ordersystem_users) THEN user_key END AS user_key,
       restaurant_key, restaurant_from, order_ts,
       CASE WHEN order_key IN (SELECT object_id FROM ordersystem_orders
                               WHERE load_ts < TIMESTAMP '2023-02-01')
            THEN 1 ELSE 2 END AS first_run
FROM ${orders_with_version}
