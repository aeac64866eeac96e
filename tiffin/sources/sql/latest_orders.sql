-- Each order's latest row, with the value of its basket.
SELECT *,
       list_sum([item.price::DECIMAL(28, 2) * item.quantity FOR item IN items])::DECIMAL(28, 2)
           AS items_sum
FROM ${order_rows}
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, id DESC) = 1
