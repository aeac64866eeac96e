-- All columns but the surrogate.
SELECT order_ts AS ts, year(order_ts)::INTEGER AS ts_year, month(order_ts)::INTEGER AS ts_month,
       day(order_ts)::INTEGER AS ts_day, strftime(order_ts, '%H:%M:%S.%f') AS ts_time,
       order_ts::DATE AS ts_date,
       CASE WHEN min(load_ts) < TIMESTAMP '2023-02-01' THEN 1 ELSE 2 END AS run_no
FROM ${order_rows}
WHERE order_ts IS NOT NULL
GROUP BY order_ts
