WITH ordersystem_orders AS (FROM ordersystem_orders WHERE update_ts > TIMESTAMP '2022-01-01'),
     ordersystem_restaurants AS (FROM ordersystem_restaurants WHERE update_ts > TIMESTAMP '2022-01-01'),
     ordersystem_users AS (FROM ordersystem_users WHERE update_ts > TIMESTAMP '2022-01-01')
SELECT 'stg_order_system_load' AS job, count(*) AS row_count, NULL::DECIMAL(38, 4) AS amount
FROM ${stg_order_system_load}
UNION ALL SELECT 'stg_bonus_events_load', count(*), NULL FROM ${valid_events}
UNION ALL SELECT 'stg_bonus_users_load', count(*), NULL FROM ${stg_bonus_users_load}
UNION ALL SELECT 'stg_bonus_ranks_load', count(*), NULL FROM ${stg_bonus_ranks_load}
UNION ALL SELECT 'ods_couriers_load', count(*), NULL FROM ${ods_couriers_load}
UNION ALL SELECT 'ods_restaurants_load', count(*), NULL FROM ${ods_restaurants_load}
UNION ALL SELECT 'ods_deliveries_load', count(*), sum(order_sum)::DECIMAL(38, 4)
          FROM ${ods_deliveries_load}
UNION ALL SELECT 'dds_users_load', count(*), NULL FROM ${dds_users_load}
UNION ALL SELECT 'dds_restaurants_load', count(*), NULL FROM ${dds_restaurants_load}
UNION ALL SELECT 'dds_timestamps_load', count(*), NULL FROM ${dds_timestamps_load}
UNION ALL SELECT 'dds_couriers_load', count(*), NULL FROM ${dds_couriers_load}
UNION ALL SELECT 'dds_products_load', count(*), NULL FROM ${dds_products_load}
UNION ALL SELECT 'dds_orders_load', count(*), NULL FROM ${dds_orders_load}
UNION ALL SELECT 'dds_product_sales_load', count(*), sum(total_sum)::DECIMAL(38, 4)
          FROM ${sales_lines}
UNION ALL SELECT 'dds_deliveries_load', count(*), sum(order_sum)::DECIMAL(38, 4)
          FROM ${dds_deliveries_load}
UNION ALL SELECT 'cdm_settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(38, 4)
          FROM ${cdm_settlement_report}
UNION ALL SELECT 'cdm_courier_ledger', count(*), sum(courier_reward_sum)::DECIMAL(38, 4)
          FROM ${cdm_courier_ledger}
