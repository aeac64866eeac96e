WITH paid AS ${earlier_courier_ledger},
compared AS (
    SELECT courier_key, settlement_year, settlement_month,
           coalesce(max(courier_reward_sum) FILTER (is_paid), 0) AS paid_sum,
           coalesce(max(courier_reward_sum) FILTER (NOT is_paid), 0) AS due_sum,
           due_sum - paid_sum AS adjustment,
           max(rate_avg) FILTER (is_paid) AS paid_rate_avg,
           max(rate_avg) FILTER (NOT is_paid) AS due_rate_avg
    FROM (SELECT *, true AS is_paid FROM paid UNION ALL SELECT *, false FROM ${cdm_courier_ledger})
    WHERE settlement_year IS NULL OR make_date(settlement_year, settlement_month, 1) < '2023-02-01'
    GROUP BY courier_key, settlement_year, settlement_month
)
SELECT * FROM compared WHERE adjustment <> 0
