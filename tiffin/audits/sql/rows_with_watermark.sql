-- Every feed row with the watermark that its run started from.
SELECT *,
       greatest(TIMESTAMP '2022-01-01', max(update_ts) OVER (
           PARTITION BY collection ORDER BY load_ts
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS low_ts
FROM ${all_feeds}
