-- All columns but the surrogate.
SELECT delivery_id AS delivery_key, courier_key, order_key, rate, order_sum, tip_sum,
       CASE WHEN first_seen >= TIMESTAMP '2023-02-01' THEN 'inserted'
            WHEN updated_ts >= TIMESTAMP '2023-02-01' THEN 'updated'
            ELSE 'kept' END AS action
FROM ${paid_deliveries}
JOIN (SELECT delivery_id, min(load_ts) AS first_seen FROM ${delivery_winners} GROUP BY ALL)
     USING (delivery_id)
