WITH tried AS (
    SELECT *, update_ts <= low_ts - to_minutes(lookback_minutes) AS is_missed
    FROM (SELECT *, unnest([0, 15, 60, 360, 1440, 10080, 43200]) AS lookback_minutes
          FROM ${rows_with_watermark})
), per_document AS (
    SELECT collection, lookback_minutes, object_id, count(*) FILTER (is_missed) AS missed,
           max(update_ts) AS newest, max(update_ts) FILTER (NOT is_missed) AS newest_loaded
    FROM tried
    GROUP BY ALL
)
SELECT collection, lookback_minutes, sum(missed)::BIGINT AS missed_rows,
       count(*) FILTER (newest_loaded IS NULL) AS lost_documents,
       count(*) FILTER (newest_loaded < newest) AS stale_documents
FROM per_document
GROUP BY ALL
