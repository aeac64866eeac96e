SELECT CASE grouping(order_year, order_month, restaurant_key)
            WHEN 0 THEN 'restaurant' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       order_year, order_month, restaurant_key, count(*) AS orders_count,
       count(DISTINCT user_key) AS users_count, coalesce(sum(items_sum), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, year(order_ts)::INTEGER AS order_year, month(order_ts)::INTEGER AS order_month
      FROM ${latest_orders}
      WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL)
GROUP BY ROLLUP (order_year, order_month, restaurant_key)
