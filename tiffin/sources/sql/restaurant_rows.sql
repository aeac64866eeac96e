-- Every row of the restaurant feed, numbered per restaurant in arrival order.
SELECT id, object_id AS restaurant_key, update_ts, load_ts,
       row_number() OVER (PARTITION BY object_id ORDER BY load_ts, id) AS step,
       document ->> '$.name' AS restaurant_name,
       json_type(document, '$.menu') = 'ARRAY' AS has_menu,
       json_extract(document, '$.menu[*]') AS menu
FROM (SELECT *, TRY_CAST(object_value AS JSON) AS document FROM ordersystem_restaurants)
