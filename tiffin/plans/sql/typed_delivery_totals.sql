-- Control totals of the typed deliveries.
SELECT count(*) AS row_count,
       coalesce(sum(order_sum), 0)::DECIMAL(28, 2) AS order_total_sum,
       coalesce(sum(tip_sum), 0)::DECIMAL(28, 2) AS tips_sum,
       max(updated_ts) AS watermark_ts
FROM ${ods_deliveries_load}
