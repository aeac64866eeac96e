WITH ordersystem_orders AS (FROM ordersystem_orders WHERE update_ts > TIMESTAMP '2022-01-01'),
     ordersystem_restaurants AS (FROM ordersystem_restaurants WHERE update_ts > TIMESTAMP '2022-01-01'),
     ordersystem_users AS (FROM ordersystem_users WHERE update_ts > TIMESTAMP '2022-01-01')
SELECT order_key, order_status, order_ts, u.user_key, user_name, restaurant_key, restaurant_name,
       coalesce(sales_rows, 0) AS sales_rows, sales_sum, bonus_payment_sum, bonus_grant_sum,
       coalesce(deliveries, 0) AS deliveries, coalesce(couriers, 0) AS couriers,
       delivered_sum, tips_sum, rate_avg
FROM ${orders_with_version} o
LEFT JOIN ${dds_users_load} u ON u.user_key = o.user_key
LEFT JOIN (SELECT order_key, count(*) AS sales_rows, sum(total_sum)::DECIMAL(28, 2) AS sales_sum,
                  sum(bonus_payment)::DECIMAL(28, 2) AS bonus_payment_sum,
                  sum(bonus_grant)::DECIMAL(28, 2) AS bonus_grant_sum
           FROM ${sales_lines} GROUP BY ALL) USING (order_key)
LEFT JOIN (SELECT order_key, count(*) AS deliveries, count(DISTINCT courier_key) AS couriers,
                  sum(order_sum)::DECIMAL(28, 2) AS delivered_sum,
                  sum(tip_sum)::DECIMAL(28, 2) AS tips_sum, avg(rate) AS rate_avg
           FROM ${dds_deliveries_load} GROUP BY ALL) USING (order_key)
