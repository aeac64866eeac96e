-- Every row of the delivery pulls, typed, and whether it is valid.
WITH spellings AS (
    SELECT *, TRY_CAST(object_value AS JSON) AS document FROM deliverysystem_deliveries
), typed AS (
    SELECT id, load_ts, document,
           document ->> '$.delivery_id' AS delivery_id,
           document ->> '$.order_id' AS order_id,
           TRY_CAST(regexp_extract(document ->> '$.order_ts',
               '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP)
               AS order_ts,
           document ->> '$.courier_id' AS courier_id,
           document ->> '$.address' AS address,
           TRY_CAST(regexp_extract(document ->> '$.delivery_ts',
               '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP)
               AS delivery_ts,
           TRY_CAST(regexp_extract(document ->> '$.rate', '^-?\d+$') AS INTEGER) AS rate,
           TRY_CAST(regexp_extract(document ->> '$.sum',
               '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(17, 2)) AS order_sum,
           TRY_CAST(regexp_extract(document ->> '$.tip_sum',
               '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(17, 2)) AS tip_sum
    FROM spellings
)
SELECT *,
       (length(delivery_id) <= 24 AND length(order_id) <= 24 AND length(courier_id) <= 24
        AND address IS NOT NULL AND order_ts IS NOT NULL AND delivery_ts IS NOT NULL
        AND rate IS NOT NULL AND order_sum IS NOT NULL AND tip_sum IS NOT NULL) IS TRUE AS is_valid,
       struct_pack(order_id, order_ts, courier_id, address, delivery_ts, rate, order_sum, tip_sum)
           AS content
FROM typed
