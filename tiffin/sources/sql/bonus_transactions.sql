-- The valid bonus transactions with their payment entries and totals.
SELECT *,
       coalesce(list_sum([line.bonus_payment FOR line IN payments]), 0)::DECIMAL(28, 2) AS spent,
       coalesce(list_sum([line.bonus_grant FOR line IN payments]), 0)::DECIMAL(28, 2) AS granted
FROM (
    SELECT id AS event_id, event_ts,
           document ->> '$.order_id' AS order_key,
           [{product_key: line ->> '$.product_id',
             bonus_payment: TRY_CAST(regexp_extract(line ->> '$.bonus_payment',
                 '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)),
             bonus_grant: TRY_CAST(regexp_extract(line ->> '$.bonus_grant',
                 '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2))}
            FOR line IN json_extract(document, '$.product_payments[*]')] AS payments
    FROM (SELECT *, TRY_CAST(event_value AS JSON) AS document FROM ${valid_events})
    WHERE event_type = 'bonus_transaction')
