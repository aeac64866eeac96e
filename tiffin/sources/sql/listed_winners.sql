-- Each courier's and restaurant's winning row in each pull.
SELECT * FROM ${listed_rows} QUALIFY id = max(id) OVER (PARTITION BY entity, object_id, load_ts)
