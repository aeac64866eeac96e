SELECT order_key, product_key, item_lines, bonus_lines, bonus_events,
       (item_sum * (bonus_lines - 1))::DECIMAL(28, 2) AS overstated_sum
FROM (SELECT order_key, product_key, count(*) AS item_lines,
             coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS item_sum
      FROM ${latest_order_items} GROUP BY ALL)
JOIN (SELECT order_key, product_key, count(*) AS bonus_lines, count(DISTINCT event_id) AS bonus_events
      FROM ${bonus_lines} GROUP BY ALL) USING (order_key, product_key)
WHERE bonus_lines > 1
