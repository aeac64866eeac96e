-- Each courier's and restaurant's last name, and the pull that last changed it.
SELECT entity, object_id, arg_max(name, load_ts) AS name, max(load_ts) AS updated_ts
FROM (SELECT * FROM ${listed_winners}
      QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY entity, object_id ORDER BY load_ts))
GROUP BY ALL
