WITH changes AS MATERIALIZED (
    SELECT delivery_id, load_ts, order_sum, tip_sum,
           lead(load_ts) OVER (PARTITION BY delivery_id ORDER BY load_ts) AS replaced_ts
    FROM ${delivery_winners}
    WHERE content IS DISTINCT FROM previous
), pulls AS (
    SELECT load_ts, count(delivery_id) AS changed_rows,
           CASE WHEN count(delivery_id) = 0 THEN 'no_version'
                WHEN row_number() OVER (PARTITION BY count(delivery_id) = 0
                                        ORDER BY load_ts DESC) <= 3 THEN 'retained'
                ELSE 'expired' END AS state
    FROM (SELECT DISTINCT load_ts FROM deliverysystem_deliveries) LEFT JOIN changes USING (load_ts)
    GROUP BY load_ts
), retained AS (
    SELECT p.load_ts, count(*) AS row_count, sum(order_sum)::DECIMAL(28, 2) AS order_total_sum,
           sum(tip_sum)::DECIMAL(28, 2) AS tips_sum, max(c.load_ts) AS watermark_ts
    FROM pulls p
    JOIN changes c ON c.load_ts <= p.load_ts AND (replaced_ts IS NULL OR replaced_ts > p.load_ts)
    WHERE state = 'retained'
    GROUP BY p.load_ts
)
FROM pulls LEFT JOIN retained USING (load_ts)
