-- One row per order item and bonus line for it.
SELECT i.*, (price::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS total_sum,
       coalesce(bonus_payment, 0) AS bonus_payment, coalesce(bonus_grant, 0) AS bonus_grant
FROM (SELECT * EXCLUDE (items), unnest(items, recursive := true) FROM ${orders_with_version}) i
LEFT JOIN ${bonus_lines} b USING (order_key, product_key)
