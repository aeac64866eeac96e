WITH tiers AS MATERIALIZED (
    SELECT DISTINCT courier_key, settlement_year, settlement_month, tier,
           make_date(settlement_year, settlement_month, 1) AS month_start
    FROM ${paid_deliveries}
    WHERE tier IS NOT NULL
)
SELECT t.settlement_year, t.settlement_month, coalesce(p.tier, 0) AS previous_tier, t.tier,
       count(*) AS couriers, sum(courier_reward_sum)::DECIMAL(28, 2) AS reward_sum
FROM tiers t
JOIN ${cdm_courier_ledger} USING (courier_key, settlement_year, settlement_month)
LEFT JOIN tiers p ON p.courier_key = t.courier_key AND p.month_start = t.month_start - INTERVAL 1 MONTH
GROUP BY ALL
