WITH trips AS MATERIALIZED (FROM ${ods_deliveries_load} WHERE delivery_ts > order_ts),
marked AS (
    SELECT *,
           (SELECT count(*) FROM trips other
            WHERE other.courier_id = t.courier_id
              AND other.order_ts <= t.order_ts AND t.order_ts < other.delivery_ts) AS carried,
           (order_ts <= INTERVAL 60 MINUTE + max(delivery_ts) OVER (
               PARTITION BY courier_id ORDER BY order_ts, delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE AS opens_shift
    FROM trips t
)
SELECT courier_id, min(order_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
       sum(tip_sum)::DECIMAL(28, 2) AS tips_sum, max(carried) AS peak_load
FROM (SELECT *, count(*) FILTER (opens_shift)
                    OVER (PARTITION BY courier_id ORDER BY order_ts, delivery_id) AS shift_no
      FROM marked)
GROUP BY courier_id, shift_no
