SELECT delivery_id, courier_key, settlement_year, settlement_month, order_sum, rate_avg,
       pay_percent, minimum_pay, pay, pay > order_sum::DECIMAL(28, 2) * pay_percent * 0.01 AS at_minimum
FROM ${paid_deliveries}
