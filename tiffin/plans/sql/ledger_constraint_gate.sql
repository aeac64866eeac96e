WITH checked AS (
    SELECT courier_key, settlement_year, settlement_month, unnest([
        ('settlement_year', settlement_year, 2022, 2500),
        ('settlement_month', settlement_month, 1, 12),
        ('orders_count', orders_count, 0, NULL),
        ('order_total_sum', order_total_sum, 0, NULL),
        ('rate_avg', rate_avg, 0, 5),
        ('order_processing_fee', order_processing_fee, 0, NULL),
        ('courier_order_sum', courier_order_sum, 0, NULL),
        ('courier_tips_sum', courier_tips_sum, 0, NULL),
        ('courier_reward_sum', courier_reward_sum, 0, NULL)
    ]::STRUCT(column_name VARCHAR, bad_value DOUBLE, low INTEGER, high INTEGER)[], recursive := true)
    FROM ${cdm_courier_ledger}
)
SELECT * EXCLUDE (low, high) FROM checked WHERE bad_value < low OR bad_value > high
