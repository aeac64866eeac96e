SELECT event_id, user_key, event_ts, granted, spent,
       (sum(granted - spent) OVER (PARTITION BY user_key ORDER BY event_ts, event_id))::DECIMAL(28, 2)
           AS balance
FROM ${bonus_transactions} JOIN ${latest_orders} USING (order_key)
WHERE user_key IS NOT NULL
