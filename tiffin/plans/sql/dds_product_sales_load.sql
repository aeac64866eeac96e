WITH product_versions AS MATERIALIZED ${dds_products_load}
SELECT s.order_key, s.product_key, p.active_from AS product_from, p.product_name,
       s.quantity AS item_count, s.price, s.total_sum, s.bonus_payment, s.bonus_grant
FROM ${sales_lines} s
LEFT JOIN product_versions p
  ON p.restaurant_key = s.restaurant_key AND p.restaurant_from = s.restaurant_from
 AND p.product_key = s.product_key AND p.active_from <= s.update_ts AND s.update_ts < p.active_to
