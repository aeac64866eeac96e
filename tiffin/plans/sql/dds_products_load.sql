-- All columns but the surrogate.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT e.* EXCLUDE (step), v.active_from AS restaurant_from, v.active_to AS restaurant_to,
           row_number() OVER (PARTITION BY e.restaurant_key, v.active_from, e.product_key
                              ORDER BY e.step) AS step
    FROM ${menu_entries} e
    JOIN ${restaurant_history_by_step} v
      ON v.restaurant_key = e.restaurant_key AND v.step = e.step
     AND v.active_from <= e.update_ts AND e.update_ts < v.active_to
), products AS (
    SELECT restaurant_key, restaurant_from, product_key, step, product_name, product_price,
           restaurant_from AS active_from, restaurant_to AS active_to
    FROM entries
    WHERE step = 1
    UNION ALL
    SELECT e.restaurant_key, e.restaurant_from, e.product_key, e.step, unnest(CASE
        WHEN ((e.product_name <> p.product_name OR e.product_price <> p.product_price)
              AND (p.active_from = e.update_ts
                   OR p.active_from < e.update_ts AND e.update_ts < p.active_to)) IS NOT TRUE
        THEN [{name: p.product_name, price: p.product_price, starts: p.active_from, ends: p.active_to}]
        WHEN e.update_ts = p.active_from
        THEN [{name: e.product_name, price: e.product_price, starts: p.active_from, ends: p.active_to}]
        ELSE [{name: p.product_name, price: p.product_price, starts: p.active_from,
               ends: e.update_ts - INTERVAL 1 MILLISECOND},
              {name: e.product_name, price: e.product_price, starts: e.update_ts, ends: p.active_to}]
        END, recursive := true)
    FROM products p
    JOIN entries e
      ON e.restaurant_key = p.restaurant_key AND e.restaurant_from = p.restaurant_from
     AND e.product_key = p.product_key AND e.step = p.step + 1
)
SELECT * EXCLUDE (step)
FROM products
QUALIFY step = max(step) OVER (PARTITION BY restaurant_key, restaurant_from, product_key)
