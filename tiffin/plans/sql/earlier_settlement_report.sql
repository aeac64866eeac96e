-- The settlement report of the documents that were loaded before the cutoff.
WITH ordersystem_orders AS (FROM ordersystem_orders WHERE load_ts < TIMESTAMP '2023-02-01'),
     ordersystem_restaurants AS (FROM ordersystem_restaurants WHERE load_ts < TIMESTAMP '2023-02-01')
SELECT * FROM ${cdm_settlement_report}
