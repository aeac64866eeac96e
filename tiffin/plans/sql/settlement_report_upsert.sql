WITH earlier AS ${earlier_settlement_report},
     later AS ${cdm_settlement_report}
SELECT unnest(CASE WHEN later.settlement_date IS NULL THEN earlier ELSE later END),
       earlier.restaurant_reward_sum AS old_reward_sum,
       CASE WHEN earlier.settlement_date IS NULL THEN 'inserted'
            WHEN later.settlement_date IS NULL THEN 'stale'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'kept' END AS action
FROM earlier FULL JOIN later
  ON earlier.restaurant_key IS NOT DISTINCT FROM later.restaurant_key
 AND earlier.restaurant_from IS NOT DISTINCT FROM later.restaurant_from
 AND earlier.settlement_date = later.settlement_date
