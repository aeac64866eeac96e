WITH extracted AS (
    SELECT *, row_number() OVER (PARTITION BY collection, object_id ORDER BY update_ts, id) AS place
    FROM ${all_feeds}
    WHERE update_ts > TIMESTAMP '2022-01-01'
), runs AS (
    SELECT collection, object_id,
           arg_max(struct_pack(update_ts, object_value), place)
               FILTER (load_ts < TIMESTAMP '2023-02-01') AS earlier,
           arg_max(struct_pack(update_ts, object_value), place) AS later
    FROM extracted
    GROUP BY ALL
)
SELECT collection, object_id, later.update_ts, later.object_value,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = later THEN 'kept' ELSE 'updated' END
           AS action
FROM runs
