-- Every row of the order feed, typed.
SELECT id, object_id AS order_key, update_ts, load_ts,
       json_type(document) = 'OBJECT' AS is_object,
       document ->> '$.final_status' AS order_status,
       document ->> '$.user.id' AS user_key,
       document ->> '$.restaurant.id' AS restaurant_key,
       TRY_CAST(regexp_extract(document ->> '$.date',
           '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP) AS order_ts,
       [{product_key: item ->> '$.id',
         product_name: item ->> '$.name',
         price: TRY_CAST(regexp_extract(item ->> '$.price',
             '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)),
         quantity: TRY_CAST(regexp_extract(item ->> '$.quantity', '^-?\d+$') AS INTEGER)}
        FOR item IN json_extract(document, '$.order_items[*]')] AS items
FROM (SELECT *, TRY_CAST(object_value AS JSON) AS document FROM ordersystem_orders)
