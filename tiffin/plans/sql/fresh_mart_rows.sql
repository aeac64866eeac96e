-- The rows of both marts after a full run, each as its key, its values and its reward.
WITH ordersystem_orders AS (FROM ordersystem_orders WHERE update_ts > TIMESTAMP '2022-01-01'),
     ordersystem_restaurants AS (FROM ordersystem_restaurants WHERE update_ts > TIMESTAMP '2022-01-01')
SELECT 'cdm_settlement_report' AS job,
       json_array(restaurant_key, restaurant_from, settlement_date)::VARCHAR AS mart_key,
       r::VARCHAR AS content, restaurant_reward_sum::DECIMAL(38, 4) AS reward
FROM ${cdm_settlement_report} r
UNION ALL
SELECT 'cdm_courier_ledger', json_array(courier_key, settlement_year, settlement_month)::VARCHAR,
       l::VARCHAR, courier_reward_sum
FROM ${cdm_courier_ledger} l
