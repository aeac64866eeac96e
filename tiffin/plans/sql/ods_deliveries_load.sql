-- All columns but the surrogate.
SELECT delivery_id, order_id, order_ts, courier_id, address, delivery_ts, rate, order_sum, tip_sum,
       load_ts AS updated_ts
FROM ${delivery_winners}
WHERE content IS DISTINCT FROM previous
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY delivery_id)
