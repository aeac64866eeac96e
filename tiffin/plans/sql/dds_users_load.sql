-- All columns but the surrogate.
WITH runs AS (
    SELECT user_key,
           arg_max(struct_pack(user_name, user_login), (update_ts, id))
               FILTER (load_ts < TIMESTAMP '2023-02-01') AS earlier,
           arg_max(struct_pack(user_name, user_login), (update_ts, id)) AS later
    FROM ${user_rows}
    GROUP BY ALL
)
SELECT user_key, later.user_name, later.user_login,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'kept' END AS action
FROM runs
