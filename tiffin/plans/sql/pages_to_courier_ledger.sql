WITH page_pull AS MATERIALIZED (
    SELECT endpoint, row_number() OVER (ORDER BY walk_id, page_offset, entry_no) AS id,
           object_value, TIMESTAMP '9999-12-31' AS load_ts
    FROM ${stg_delivery_pages_load}
), deliverysystem_deliveries AS (
    SELECT id, object_value, load_ts FROM deliverysystem_deliveries
    UNION ALL SELECT id, object_value, load_ts FROM page_pull WHERE endpoint = 'deliveries'
), deliverysystem_couriers AS (
    SELECT id, object_value, load_ts FROM deliverysystem_couriers
    UNION ALL SELECT id, object_value, load_ts FROM page_pull WHERE endpoint = 'couriers'
), changes AS (
    SELECT courier_key, settlement_year, settlement_month,
           count(*) FILTER (updated_ts = TIMESTAMP '9999-12-31') AS changed_deliveries
    FROM ${paid_deliveries}
    GROUP BY ALL
)
SELECT l.*, c.changed_deliveries
FROM ${cdm_courier_ledger} l
JOIN changes c
  ON c.courier_key IS NOT DISTINCT FROM l.courier_key
 AND c.settlement_year IS NOT DISTINCT FROM l.settlement_year
 AND c.settlement_month IS NOT DISTINCT FROM l.settlement_month
