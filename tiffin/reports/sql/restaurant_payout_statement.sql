WITH daily AS (
    SELECT restaurant_key, settlement_date, coalesce(sum(restaurant_reward_sum), 0) AS reward
    FROM ${cdm_settlement_report}
    GROUP BY ALL
)
SELECT restaurant_key, settlement_date, restaurant_name, reward::DECIMAL(32, 4) AS reward_sum,
       (sum(reward) OVER (PARTITION BY restaurant_key ORDER BY settlement_date
                          RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(32, 4) AS week_sum,
       (sum(reward) OVER (PARTITION BY restaurant_key, date_trunc('month', settlement_date)
                          ORDER BY settlement_date))::DECIMAL(32, 4) AS month_to_date_sum
FROM daily
JOIN (SELECT restaurant_key, arg_max(restaurant_name, active_from) AS restaurant_name
      FROM ${dds_restaurants_load} GROUP BY ALL) USING (restaurant_key)
