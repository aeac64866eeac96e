WITH sides AS (
    SELECT delivery_id,
           arg_max(content, load_ts) FILTER (load_ts < TIMESTAMP '2023-02-01') AS settled,
           arg_max(content, load_ts) FILTER (load_ts >= TIMESTAMP '2023-02-01') AS later
    FROM ${delivery_winners}
    GROUP BY ALL
)
SELECT delivery_id, kept.order_id, kept.order_ts, kept.courier_id, kept.address, kept.delivery_ts,
       taken.rate, kept.order_sum, taken.tip_sum,
       CASE WHEN settled IS NULL THEN 'inserted' WHEN later IS NULL THEN 'untouched' ELSE 'matched' END
           AS action
FROM (SELECT *, coalesce(settled, later) AS kept, coalesce(later, settled) AS taken FROM sides)
