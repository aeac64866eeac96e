WITH product_versions AS MATERIALIZED ${dds_products_load}
SELECT i.order_key, i.item_no::INTEGER AS item_no, i.product_key,
       CASE WHEN r.active_from IS NULL THEN 'no_restaurant_version'
            WHEN p.active_from IS NULL THEN 'no_product_version'
            WHEN i.price IS NULL OR p.product_price IS NULL THEN 'no_price'
            WHEN i.price <> p.product_price THEN 'price_differs' END AS issue,
       i.price AS charged_price, p.product_price AS menu_price,
       ((i.price::DECIMAL(28, 2) - p.product_price) * i.quantity)::DECIMAL(28, 2) AS overcharge
FROM ${latest_order_items} i
LEFT JOIN ${dds_restaurants_load} r
  ON r.restaurant_key = i.restaurant_key AND r.active_from <= i.order_ts AND i.order_ts < r.active_to
LEFT JOIN product_versions p
  ON p.restaurant_key = r.restaurant_key AND p.restaurant_from = r.active_from
 AND p.product_key = i.product_key AND p.active_from <= i.order_ts AND i.order_ts < p.active_to
WHERE i.order_ts IS NOT NULL AND issue IS NOT NULL
