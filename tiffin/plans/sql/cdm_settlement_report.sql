SELECT restaurant_key, restaurant_from, restaurant_name, order_ts::DATE AS settlement_date,
       sum(quantity)::BIGINT AS orders_count,
       sum(total_sum)::DECIMAL(28, 2) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(28, 2) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(28, 2) AS orders_bonus_granted_sum,
       (sum(total_sum) * 0.25)::DECIMAL(30, 4) AS order_processing_fee,
       (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(30, 4) AS restaurant_reward_sum
FROM ${sales_lines}
WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL
GROUP BY ALL
