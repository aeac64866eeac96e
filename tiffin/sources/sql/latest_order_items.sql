-- The basket entries of each order's latest row.
SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item_no, unnest(items, recursive := true)
FROM ${latest_orders}
