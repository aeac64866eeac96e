SELECT restaurant_key, month_start,
       (row_number() OVER (PARTITION BY restaurant_key, month_start
                           ORDER BY revenue DESC, product_key))::INTEGER AS place,
       product_key, quantity, revenue
FROM (SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS month_start, product_key,
             sum(quantity)::BIGINT AS quantity,
             sum(price::DECIMAL(28, 2) * quantity)::DECIMAL(28, 2) AS revenue
      FROM ${latest_order_items}
      WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL
        AND product_key IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 3
