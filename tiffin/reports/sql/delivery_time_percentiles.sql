SELECT restaurant_key, month_start, len(seconds) AS deliveries,
       seconds[(len(seconds) * 50 + 99) // 100] AS p50_seconds,
       seconds[(len(seconds) * 95 + 99) // 100] AS p95_seconds,
       seconds[-1] AS max_seconds
FROM (SELECT o.restaurant_key, date_trunc('month', d.order_ts)::DATE AS month_start,
             list_sort(list((epoch_us(d.delivery_ts) - epoch_us(d.order_ts)) // 1000000)) AS seconds
      FROM ${ods_deliveries_load} d
      LEFT JOIN ${latest_orders} o ON o.order_key = d.order_id
      WHERE d.delivery_ts >= d.order_ts
      GROUP BY ALL)
