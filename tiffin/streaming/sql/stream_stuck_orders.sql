SELECT order_key, order_status, restaurant_key, update_ts,
       (epoch_us(clock) - epoch_us(update_ts)) // 60000000 AS quiet_minutes
FROM (SELECT *, max(update_ts) OVER () AS clock FROM ${latest_orders})
WHERE update_ts < clock - INTERVAL 2 HOUR AND (order_status IN ('CLOSED', 'CANCELLED')) IS NOT TRUE
