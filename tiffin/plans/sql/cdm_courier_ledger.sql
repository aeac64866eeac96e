SELECT courier_key, courier_name, settlement_year, settlement_month,
       count(DISTINCT order_key)::INTEGER AS orders_count,
       sum(order_sum)::DECIMAL(14, 2) AS order_total_sum,
       rate_avg,
       round(sum(order_sum) * 0.25, 2)::DECIMAL(14, 2) AS order_processing_fee,
       round(sum(pay), 2)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       round(round(sum(pay), 2) + sum(tip_sum) * 0.95, 2)::DECIMAL(14, 2) AS courier_reward_sum
FROM ${paid_deliveries}
GROUP BY ALL
