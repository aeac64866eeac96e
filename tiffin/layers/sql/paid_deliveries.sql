-- Each delivery with its ledger group, that group's tier by exact arithmetic, and its pay.
WITH placed AS (
    SELECT d.delivery_id, d.rate, d.order_sum, d.tip_sum, d.updated_ts, o.order_key,
           c.object_id AS courier_key, c.name AS courier_name,
           year(o.order_ts)::INTEGER AS settlement_year, month(o.order_ts)::INTEGER AS settlement_month
    FROM ${ods_deliveries_load} d
    LEFT JOIN ${ods_couriers_load} c ON c.object_id = d.courier_id
    LEFT JOIN ${latest_orders} o ON o.order_key = d.order_id
), ratings AS (
    SELECT courier_key, settlement_year, settlement_month, avg(rate) AS rate_avg,
           CASE WHEN sum(rate) * 10 < count(*) * 40 THEN 1
                WHEN sum(rate) * 10 < count(*) * 45 THEN 2
                WHEN sum(rate) * 10 < count(*) * 49 THEN 3
                ELSE 4 END AS tier
    FROM placed
    GROUP BY ALL
)
SELECT *,
       coalesce([5, 7, 8, 10][tier], 0) AS pay_percent,
       coalesce([100, 150, 175, 200][tier], 0) AS minimum_pay,
       greatest(order_sum::DECIMAL(28, 2) * pay_percent * 0.01, minimum_pay)::DECIMAL(21, 4) AS pay
FROM placed LEFT JOIN ratings USING (courier_key, settlement_year, settlement_month)
