-- The three order-system feeds as one table.
SELECT 'orders' AS collection, * FROM ordersystem_orders
UNION ALL SELECT 'restaurants', * FROM ordersystem_restaurants
UNION ALL SELECT 'users', * FROM ordersystem_users
