SELECT restaurant_key, settlement_year, settlement_month,
       coalesce(sum(fee), 0)::DECIMAL(32, 4) AS fee_sum, count(pay) AS deliveries,
       coalesce(sum(pay), 0)::DECIMAL(32, 4) AS courier_pay_sum,
       (fee_sum - courier_pay_sum)::DECIMAL(32, 4) AS margin
FROM (SELECT restaurant_key, year(settlement_date)::INTEGER AS settlement_year,
             month(settlement_date)::INTEGER AS settlement_month, order_processing_fee AS fee
      FROM ${cdm_settlement_report}
      UNION ALL BY NAME
      SELECT restaurant_key, settlement_year, settlement_month, pay
      FROM ${paid_deliveries} JOIN ${orders_with_version} USING (order_key)
      WHERE settlement_month IS NOT NULL)
GROUP BY restaurant_key, settlement_year, settlement_month
