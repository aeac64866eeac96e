SELECT load_ts, low_ts, max(update_ts) FILTER (update_ts > low_ts) AS high_ts,
       count(*) FILTER (update_ts > low_ts) AS loaded_rows,
       count(*) FILTER (update_ts <= low_ts) AS missed_rows
FROM ${rows_with_watermark}
WHERE collection = 'orders'
GROUP BY ALL
