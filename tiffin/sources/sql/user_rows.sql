-- Every row of the user feed, typed.
SELECT id, object_id AS user_key, update_ts, load_ts,
       json_type(document) = 'OBJECT' AS is_object,
       document ->> '$.name' AS user_name,
       document ->> '$.login' AS user_login
FROM (SELECT *, TRY_CAST(object_value AS JSON) AS document FROM ordersystem_users)
