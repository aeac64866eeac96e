WITH menus AS (
    SELECT id, lead(update_ts) OVER (PARTITION BY restaurant_key ORDER BY update_ts) AS next_ts
    FROM (FROM ${restaurant_rows}
          WHERE has_menu
          QUALIFY id = max(id) OVER (PARTITION BY restaurant_key, update_ts))
), entries AS MATERIALIZED (FROM ${menu_entries} JOIN menus USING (id))
SELECT restaurant_key, update_ts, product_key,
       CASE WHEN was.id IS NULL THEN 'added'
            WHEN now.id IS NULL THEN 'removed'
            WHEN was.product_price IS DISTINCT FROM now.product_price THEN 'repriced'
            WHEN was.product_name IS DISTINCT FROM now.product_name THEN 'renamed' END AS change_type,
       was.product_name AS old_name, now.product_name AS new_name,
       was.product_price AS old_price, now.product_price AS new_price
FROM entries now
FULL JOIN (SELECT * REPLACE (next_ts AS update_ts) FROM entries WHERE next_ts IS NOT NULL) was
     USING (restaurant_key, update_ts, product_key)
WHERE change_type IS NOT NULL
