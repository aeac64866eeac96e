-- Each order with the restaurant version that holds its last update.
SELECT o.* EXCLUDE (restaurant_key), v.restaurant_key, v.active_from AS restaurant_from,
       v.restaurant_name
FROM ${latest_orders} o
LEFT JOIN ${dds_restaurants_load} v
  ON v.restaurant_key = o.restaurant_key AND v.active_from <= o.update_ts AND o.update_ts < v.active_to
