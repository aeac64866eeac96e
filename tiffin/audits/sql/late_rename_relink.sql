WITH placed AS (
    SELECT o.order_key, o.restaurant_key, o.update_ts, max(r.step) AS step
    FROM ${latest_orders} o
    LEFT JOIN ${restaurant_rows} r ON r.restaurant_key = o.restaurant_key AND r.load_ts <= o.load_ts
    GROUP BY ALL
)
SELECT o.order_key, o.restaurant_key,
       h.active_from AS loaded_from, h.restaurant_name AS loaded_name,
       f.active_from AS final_from, f.restaurant_name AS final_name
FROM placed o
LEFT JOIN ${restaurant_history_by_step} h
  ON h.restaurant_key = o.restaurant_key AND h.step = o.step
 AND h.active_from <= o.update_ts AND o.update_ts < h.active_to
LEFT JOIN ${dds_restaurants_load} f
  ON f.restaurant_key = o.restaurant_key AND f.active_from <= o.update_ts AND o.update_ts < f.active_to
WHERE loaded_from IS DISTINCT FROM final_from OR loaded_name IS DISTINCT FROM final_name
