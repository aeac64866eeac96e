SELECT order_key, row_number() OVER (ORDER BY run_no, order_key) AS id, run_no
FROM (SELECT object_id AS order_key,
             CASE WHEN min(load_ts) < TIMESTAMP '2023-02-01' THEN 1 ELSE 2 END AS run_no
      FROM ordersystem_orders
      GROUP BY object_id)
