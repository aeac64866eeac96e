WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY restaurant_key, product_key) AS product_orders,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_key) AS baskets
    FROM (SELECT DISTINCT restaurant_key, order_key, product_key
          FROM ${latest_order_items}
          WHERE order_status = 'CLOSED' AND restaurant_key IS NOT NULL AND product_key IS NOT NULL)
)
SELECT a.restaurant_key, a.product_key AS product_a, b.product_key AS product_b,
       count(*) AS pair_orders, a.product_orders AS a_orders, b.product_orders AS b_orders,
       sum(a.baskets / (a.product_orders * b.product_orders)) AS lift
FROM members a JOIN members b ON a.order_key = b.order_key AND a.product_key < b.product_key
GROUP BY ALL
HAVING count(*) >= 3
