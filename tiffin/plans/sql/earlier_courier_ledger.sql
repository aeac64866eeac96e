-- The courier ledger of the documents that were loaded before the cutoff.
WITH ordersystem_orders AS (FROM ordersystem_orders WHERE load_ts < '2023-02-01'),
     deliverysystem_deliveries AS (FROM deliverysystem_deliveries WHERE load_ts < '2023-02-01'),
     deliverysystem_couriers AS (FROM deliverysystem_couriers WHERE load_ts < '2023-02-01')
SELECT * FROM ${cdm_courier_ledger}
