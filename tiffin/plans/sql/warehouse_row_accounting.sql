-- The account of a warehouse that has lost nothing.
WITH bonus_rows AS (
    SELECT 'events' AS source, id,
           event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL AS is_valid
    FROM bonussystem_events
    UNION ALL SELECT 'users', id, order_user_id IS NOT NULL FROM bonussystem_users
    UNION ALL
    SELECT 'ranks', id,
           name IS NOT NULL AND bonus_percent IS NOT NULL AND min_payment_threshold IS NOT NULL
    FROM bonussystem_ranks
), pulled_rows AS (
    SELECT 'deliveries' AS entity, id, load_ts, CASE WHEN is_valid THEN delivery_id END AS valid_key
    FROM ${delivery_rows}
    UNION ALL
    SELECT entity, id, load_ts, object_id
    FROM (SELECT 'couriers' AS entity, id, load_ts FROM deliverysystem_couriers
          UNION ALL SELECT 'restaurants', id, load_ts FROM deliverysystem_restaurants)
    LEFT JOIN ${listed_rows} USING (entity, id, load_ts)
), outcomes AS (
    SELECT 'ordersystem_' || collection AS table_name, load_ts::DATE AS load_date,
           CASE WHEN update_ts <= TIMESTAMP '2022-01-01' THEN 'excluded'
                WHEN row_number() OVER (PARTITION BY collection, object_id
                                        ORDER BY update_ts DESC, id DESC) > 1 THEN 'superseded'
                ELSE 'stored' END AS outcome
    FROM ${all_feeds}
    UNION ALL
    SELECT 'bonussystem_' || source, NULL,
           CASE WHEN row_number() OVER (PARTITION BY source, id) > 1 THEN 'repeat'
                WHEN id < 0 THEN 'excluded'
                WHEN NOT is_valid THEN 'rejected'
                ELSE 'stored' END
    FROM bonus_rows
    UNION ALL
    SELECT 'deliverysystem_' || entity, load_ts::DATE,
           CASE WHEN valid_key IS NULL THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY entity, valid_key
                                        ORDER BY load_ts DESC, id DESC) > 1 THEN 'superseded'
                ELSE 'stored' END
    FROM pulled_rows
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
