WITH typed AS MATERIALIZED ${delivery_rows},
conflicts AS (
    SELECT load_ts, delivery_id FROM typed WHERE is_valid GROUP BY ALL HAVING count(DISTINCT content) > 1
), pulls AS (
    SELECT *, invalid_rows = 0 AND conflicting_keys = 0 AS committed
    FROM (SELECT load_ts, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
                 (SELECT count(*) FROM conflicts c WHERE c.load_ts = t.load_ts) AS conflicting_keys
          FROM typed t
          GROUP BY load_ts)
), table_after AS (
    SELECT p.load_ts, t.delivery_id, arg_max(t.tip_sum, t.load_ts) AS tip_sum
    FROM pulls p JOIN typed t ON t.load_ts <= p.load_ts
    WHERE t.load_ts IN (SELECT load_ts FROM pulls WHERE committed)
    GROUP BY ALL
)
SELECT p.*,
       (SELECT count(*) FROM table_after a WHERE a.load_ts = p.load_ts) AS table_rows,
       (SELECT coalesce(sum(tip_sum), 0) FROM table_after a WHERE a.load_ts = p.load_ts)::DECIMAL(28, 2)
           AS table_tip_sum,
       max(load_ts) FILTER (committed) OVER (ORDER BY load_ts) AS watermark_ts
FROM pulls p
