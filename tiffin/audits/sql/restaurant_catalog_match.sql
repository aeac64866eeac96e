WITH ordered_from AS (
    SELECT restaurant_key, arg_max(restaurant_name, (update_ts, id)) AS order_name,
           list(restaurant_name) AS all_names
    FROM ${restaurant_rows}
    GROUP BY ALL
)
SELECT restaurant_key, order_name, delivery_name,
       CASE WHEN all_names IS NULL THEN 'only_delivery'
            WHEN delivery_name IS NULL THEN 'only_orders'
            WHEN order_name = delivery_name THEN 'same'
            WHEN regexp_replace(trim(lower(nfc_normalize(order_name)), ' '), ' +', ' ', 'g')
               = regexp_replace(trim(lower(nfc_normalize(delivery_name)), ' '), ' +', ' ', 'g')
            THEN 'spelling'
            WHEN list_contains(all_names, delivery_name) THEN 'former_name'
            ELSE 'different' END AS match_type
FROM ordered_from
FULL JOIN (SELECT object_id AS restaurant_key, name AS delivery_name FROM ${ods_restaurants_load})
     USING (restaurant_key)
