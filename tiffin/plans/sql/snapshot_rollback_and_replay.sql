SELECT unnest([1, 3]) AS stage, *
FROM (WITH deliverysystem_deliveries AS (
          FROM deliverysystem_deliveries WHERE load_ts < TIMESTAMP '2023-02-01')
      FROM ${typed_delivery_totals})
UNION ALL
SELECT unnest([2, 4]), * FROM ${typed_delivery_totals}
