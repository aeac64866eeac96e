SELECT 1 AS run_no, *
FROM (
    WITH ordersystem_orders AS (FROM ordersystem_orders WHERE load_ts < '2023-02-01'),
         ordersystem_restaurants AS (FROM ordersystem_restaurants WHERE load_ts < '2023-02-01'),
         ordersystem_users AS (FROM ordersystem_users WHERE load_ts < '2023-02-01'),
         deliverysystem_deliveries AS (FROM deliverysystem_deliveries WHERE load_ts < '2023-02-01'),
         deliverysystem_couriers AS (FROM deliverysystem_couriers WHERE load_ts < '2023-02-01'),
         deliverysystem_restaurants AS (FROM deliverysystem_restaurants WHERE load_ts < '2023-02-01'),
         bonussystem_events AS (
             FROM bonussystem_events
             QUALIFY id <= max(id) FILTER (event_ts < '2023-02-01') OVER ())
    FROM ${warehouse_full_run})
UNION ALL
SELECT unnest([2, 3]), * FROM ${warehouse_full_run}
