SELECT delivery_id, load_ts,
       CASE WHEN previous IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       nullif(concat_ws(',',
           CASE WHEN address <> previous.address THEN 'address' END,
           CASE WHEN courier_id <> previous.courier_id THEN 'courier_id' END,
           CASE WHEN delivery_ts <> previous.delivery_ts THEN 'delivery_ts' END,
           CASE WHEN order_id <> previous.order_id THEN 'order_id' END,
           CASE WHEN order_ts <> previous.order_ts THEN 'order_ts' END,
           CASE WHEN rate <> previous.rate THEN 'rate' END,
           CASE WHEN order_sum <> previous.order_sum THEN 'sum' END,
           CASE WHEN tip_sum <> previous.tip_sum THEN 'tip_sum' END), '') AS changed_fields,
       rate, tip_sum, previous.rate AS old_rate, previous.tip_sum AS old_tip_sum
FROM ${delivery_winners}
WHERE content IS DISTINCT FROM previous
