SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       count(DISTINCT user_key) AS active_users, count(*) AS orders_count,
       count(DISTINCT user_key) / max(count(DISTINCT user_key)) OVER (PARTITION BY cohort_month)
           AS retention
FROM (SELECT user_key, date_trunc('month', order_ts)::DATE AS order_month,
             date_trunc('month', min(order_ts) OVER (PARTITION BY user_key))::DATE AS cohort_month
      FROM ${latest_orders}
      WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL AND user_key IS NOT NULL)
GROUP BY cohort_month, months_since
