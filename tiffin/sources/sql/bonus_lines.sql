-- One row per payment entry of a valid bonus transaction.
SELECT event_id, generate_subscripts(payments, 1)::INTEGER AS line_no, event_ts, order_key,
       unnest(payments, recursive := true)
FROM ${bonus_transactions}
