WITH winners AS (
    FROM ${order_rows}
    WHERE order_status IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY order_key, update_ts)
), entered AS (
    FROM winners
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_key ORDER BY update_ts)
), moves AS (
    SELECT lag(order_status) OVER by_time AS from_status, order_status AS to_status,
           (epoch_us(update_ts) - epoch_us(lag(update_ts) OVER by_time)) / 1e6 AS seconds
    FROM entered
    WINDOW by_time AS (PARTITION BY order_key ORDER BY update_ts)
)
SELECT from_status, to_status, count(*) AS transitions, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
