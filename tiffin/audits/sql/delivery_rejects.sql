WITH typed AS MATERIALIZED ${delivery_rows},
fields AS (
    SELECT id, load_ts, document, unnest([
        ('delivery_id', 'too_long', length(delivery_id) > 24),
        ('order_id', 'too_long', length(order_id) > 24),
        ('courier_id', 'too_long', length(courier_id) > 24),
        ('address', NULL, false),
        ('order_ts', 'unreadable', order_ts IS NULL),
        ('delivery_ts', 'unreadable', delivery_ts IS NULL),
        ('rate', 'unreadable', rate IS NULL),
        ('sum', 'unreadable', order_sum IS NULL),
        ('tip_sum', 'unreadable', tip_sum IS NULL)
    ]::STRUCT(field_name VARCHAR, fault VARCHAR, has_fault BOOLEAN)[], recursive := true)
    FROM typed
    WHERE json_type(document) = 'OBJECT'
)
SELECT id, load_ts, field_name,
       CASE WHEN (document ->> field_name) IS NULL THEN 'missing' WHEN has_fault THEN fault END AS reason
FROM fields
WHERE reason IS NOT NULL
UNION ALL
SELECT id, load_ts, 'object_value', 'not_json'
FROM typed
WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
