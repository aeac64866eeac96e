SELECT order_key,
       CASE WHEN o.id IS NULL THEN 'unknown_order'
            WHEN order_status = 'CLOSED' AND delivered IS NULL THEN 'not_delivered'
            WHEN delivered > 0 AND order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
            WHEN delivered > 1 THEN 'several_deliveries'
            WHEN delivered = 1 AND items_sum IS DISTINCT FROM delivered_sum THEN 'amount_differs'
            END AS issue,
       order_status, items_sum, coalesce(delivered, 0) AS deliveries, delivered_sum
FROM ${latest_orders} o
FULL JOIN (SELECT order_id AS order_key, count(*) AS delivered,
                  sum(order_sum)::DECIMAL(28, 2) AS delivered_sum
           FROM ${ods_deliveries_load} GROUP BY ALL) USING (order_key)
WHERE issue IS NOT NULL
