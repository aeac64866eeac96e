-- Each delivery's winning row in each pull, with the content of the winner before.
SELECT *, lag(content) OVER (PARTITION BY delivery_id ORDER BY load_ts) AS previous
FROM (SELECT * FROM ${delivery_rows}
      WHERE is_valid
      QUALIFY id = max(id) OVER (PARTITION BY delivery_id, load_ts))
