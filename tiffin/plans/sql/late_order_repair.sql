SELECT delivery_id, order_id, order_sum, delivery_seen_ts, order_seen_ts,
       CASE WHEN order_seen_ts IS NULL THEN 'open' ELSE 'repaired' END AS state,
       year(o.order_ts)::INTEGER AS settlement_year, month(o.order_ts)::INTEGER AS settlement_month
FROM ${ods_deliveries_load} d
JOIN (SELECT delivery_id, min(load_ts) AS delivery_seen_ts FROM ${delivery_winners} GROUP BY ALL)
     USING (delivery_id)
LEFT JOIN (SELECT object_id AS order_id, min(load_ts) AS order_seen_ts
           FROM ordersystem_orders GROUP BY ALL) USING (order_id)
LEFT JOIN ${latest_orders} o ON o.order_key = d.order_id
WHERE order_seen_ts IS NULL OR order_seen_ts > delivery_seen_ts
