SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start, count(*) AS event_count,
       sum(coalesce(len(payments), 0))::BIGINT AS line_count,
       sum(spent)::DECIMAL(28, 2) AS bonus_payment_sum, sum(granted)::DECIMAL(28, 2) AS bonus_grant_sum
FROM ${bonus_transactions}
GROUP BY ALL
