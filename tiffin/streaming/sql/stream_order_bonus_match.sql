SELECT order_key, closed_ts, event_id, event_ts, spent AS bonus_payment_sum
FROM (SELECT DISTINCT order_key, update_ts AS closed_ts FROM ${order_rows} WHERE order_status = 'CLOSED')
JOIN ${bonus_transactions} USING (order_key)
WHERE event_ts BETWEEN closed_ts - INTERVAL 1 HOUR AND closed_ts + INTERVAL 1 HOUR
