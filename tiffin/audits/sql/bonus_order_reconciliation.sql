SELECT event_ts::DATE AS event_date,
       CASE WHEN o.id IS NULL THEN 'no_order'
            WHEN is_ordered IS NULL THEN 'no_item'
            WHEN order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
            WHEN order_ts IS NULL THEN 'no_date'
            ELSE 'settled' END AS outcome,
       count(*) AS line_count,
       coalesce(sum(bonus_payment), 0)::DECIMAL(28, 2) AS bonus_payment_sum,
       coalesce(sum(bonus_grant), 0)::DECIMAL(28, 2) AS bonus_grant_sum
FROM ${bonus_lines}
LEFT JOIN ${latest_orders} o USING (order_key)
LEFT JOIN (SELECT DISTINCT order_key, product_key, true AS is_ordered FROM ${latest_order_items})
     USING (order_key, product_key)
GROUP BY ALL
