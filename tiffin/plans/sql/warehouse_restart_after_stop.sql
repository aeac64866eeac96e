SELECT job,
       CASE WHEN job NOT IN ('dds_product_sales_load', 'dds_deliveries_load',
                             'cdm_settlement_report', 'cdm_courier_ledger')
            THEN row_count END AS rows_at_stop,
       row_count, amount
FROM ${warehouse_full_run}
