-- All columns but the surrogate.
SELECT object_id AS courier_key, name AS courier_name,
       CASE WHEN first_seen >= TIMESTAMP '2023-02-01' THEN 'inserted'
            WHEN updated_ts >= TIMESTAMP '2023-02-01' THEN 'updated'
            ELSE 'kept' END AS action
FROM ${ods_couriers_load}
JOIN (SELECT object_id, min(load_ts) AS first_seen
      FROM ${listed_rows} WHERE entity = 'couriers' GROUP BY ALL) USING (object_id)
