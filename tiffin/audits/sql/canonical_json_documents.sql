SELECT id, CASE WHEN is_object THEN
       '{"_id":' || to_json(order_key)
       || ',"date":' || coalesce(strftime(order_ts, '"%Y-%m-%d %H:%M:%S"'), 'null')
       || ',"final_status":' || coalesce(to_json(order_status), 'null')
       || ',"order_items":' || CASE WHEN has_items THEN '[' || coalesce(array_to_string([
              '{"id":' || coalesce(to_json(item.product_key), 'null')
              || ',"name":' || coalesce(to_json(item.product_name), 'null')
              || ',"price":' || coalesce(item.price::VARCHAR, 'null')
              || ',"quantity":' || coalesce(item.quantity::VARCHAR, 'null') || '}'
              FOR item IN items], ','), '') || ']' ELSE 'null' END
       || ',"restaurant":{"id":' || coalesce(to_json(restaurant_key), 'null')
       || '},"update_ts":' || strftime(update_ts, '"%Y-%m-%d %H:%M:%S"')
       || ',"user":{"id":' || coalesce(to_json(user_key), 'null') || '}}' END AS canonical
FROM ${order_rows}
JOIN (SELECT id, json_type(TRY_CAST(object_value AS JSON), '$.order_items') = 'ARRAY' AS has_items
      FROM ordersystem_orders) USING (id)
