SELECT order_key, update_ts, order_status, user_key, restaurant_key, order_ts, items_sum
FROM ${latest_orders}
