WITH product_versions AS MATERIALIZED ${dds_products_load}
SELECT snapshot_date, p.restaurant_key, p.product_key, r.restaurant_name, p.product_name,
       p.product_price
FROM product_versions p
JOIN ${dds_restaurants_load} r
  ON r.restaurant_key = p.restaurant_key AND r.active_from = p.restaurant_from
JOIN (SELECT DISTINCT date_trunc('month', update_ts)::DATE AS snapshot_date FROM ordersystem_restaurants)
  ON r.active_from <= snapshot_date AND snapshot_date < r.active_to
 AND p.active_from <= snapshot_date AND snapshot_date < p.active_to
