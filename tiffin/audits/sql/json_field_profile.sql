WITH texts AS (
    SELECT table_name, seen, TRY_CAST(object_value AS JSON) AS document
    FROM (SELECT 'ordersystem_orders' AS table_name, load_ts AS seen, object_value
          FROM ordersystem_orders
          UNION ALL SELECT 'deliverysystem_deliveries', load_ts, object_value
                    FROM deliverysystem_deliveries
          UNION ALL SELECT 'bonussystem_events', event_ts, event_value FROM bonussystem_events)
), fields AS (
    SELECT *, unnest(CASE WHEN json_type(document) = 'OBJECT' THEN json_keys(document) ELSE [NULL] END)
              AS field_name
    FROM texts
)
SELECT table_name, field_name,
       CASE WHEN field_name IS NULL THEN 'invalid'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS row_count, min(seen) AS first_seen, max(seen) AS last_seen
FROM (SELECT *, json_type(document, '$."' || field_name || '"') AS kind FROM fields)
GROUP BY ALL
