WITH earlier AS ${earlier_courier_ledger},
     later AS ${cdm_courier_ledger}
SELECT unnest(CASE WHEN later.orders_count IS NULL THEN earlier ELSE later END),
       earlier.courier_reward_sum AS old_reward_sum,
       CASE WHEN earlier.orders_count IS NULL THEN 'inserted'
            WHEN later.orders_count IS NULL THEN 'stale'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'kept' END AS action
FROM earlier FULL JOIN later
  ON earlier.courier_key IS NOT DISTINCT FROM later.courier_key
 AND earlier.settlement_year IS NOT DISTINCT FROM later.settlement_year
 AND earlier.settlement_month IS NOT DISTINCT FROM later.settlement_month
