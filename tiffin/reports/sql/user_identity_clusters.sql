WITH RECURSIVE logins AS MATERIALIZED (
    SELECT DISTINCT user_key, nullif(lower(trim(user_login, ' ')), '') AS login FROM ${user_rows}
), reachable AS (
    SELECT user_key, user_key AS other_key FROM logins
    UNION
    SELECT r.user_key, b.user_key
    FROM reachable r JOIN logins a ON a.user_key = r.other_key JOIN logins b ON b.login = a.login
)
SELECT user_key, min(other_key) AS cluster_key, count(DISTINCT other_key) AS cluster_size
FROM reachable
GROUP BY ALL
