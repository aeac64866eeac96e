WITH winners AS (
    FROM ${user_rows} WHERE is_object QUALIFY id = max(id) OVER (PARTITION BY user_key, update_ts)
), changes AS (
    FROM winners
    QUALIFY [user_name, user_login] IS DISTINCT FROM
            lag([user_name, user_login]) OVER (PARTITION BY user_key ORDER BY update_ts)
)
SELECT user_key, update_ts AS active_from,
       coalesce(lead(update_ts) OVER versions, TIMESTAMP '2100-01-01') AS active_to,
       user_name, user_login, lead(update_ts) OVER versions IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY user_key ORDER BY update_ts)
