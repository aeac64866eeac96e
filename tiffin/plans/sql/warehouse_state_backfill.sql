WITH last_changes AS MATERIALIZED ${ods_deliveries_load},
all_jobs AS MATERIALIZED ${warehouse_full_run},
from_presets AS (
    WITH bonussystem_events AS (
             FROM bonussystem_events
             QUALIFY id > coalesce(max(id) FILTER (event_ts < '2023-02-01') OVER (), -1)),
         deliverysystem_deliveries AS (
             FROM deliverysystem_deliveries
             WHERE (TRY_CAST(object_value AS JSON) ->> '$.delivery_id')
                   IN (SELECT delivery_id FROM last_changes WHERE updated_ts > '2023-02-01'))
    FROM ${warehouse_full_run}
), runs AS (
    SELECT 1 AS run_no, * FROM from_presets WHERE job <> 'ods_deliveries_load'
    UNION ALL SELECT 1, * FROM all_jobs WHERE job = 'ods_deliveries_load'
    UNION ALL SELECT 2, * FROM all_jobs
), last_ids AS (
    SELECT 'stg_bonus_events_load' AS job, greatest(max(id), -1) AS last_id FROM bonussystem_events
    UNION ALL SELECT 'stg_bonus_users_load', greatest(max(id), -1) FROM bonussystem_users
    UNION ALL SELECT 'stg_bonus_ranks_load', greatest(max(id), -1) FROM bonussystem_ranks
), last_times AS (
    SELECT unnest(['ods_couriers_load', 'dds_couriers_load']) AS job, max(updated_ts) AS last_time
    FROM ${ods_couriers_load}
    UNION ALL SELECT 'ods_restaurants_load', max(updated_ts) FROM ${ods_restaurants_load}
    UNION ALL
    SELECT unnest(['ods_deliveries_load', 'dds_deliveries_load']), max(updated_ts) FROM last_changes
)
SELECT run_no, job, row_count, amount,
       coalesce(last_id::VARCHAR,
                strftime(CASE WHEN run_no = 1 AND job = 'dds_deliveries_load'
                              THEN greatest(last_time, TIMESTAMP '2023-02-01') ELSE last_time END,
                         '%Y-%m-%d %H:%M:%S.%f')) AS cursor_value
FROM runs LEFT JOIN last_ids USING (job) LEFT JOIN last_times USING (job)
