-- The first entry of each product in each row of the restaurant feed.
SELECT id, restaurant_key, update_ts, step,
       entry ->> '$._id' AS product_key,
       entry ->> '$.name' AS product_name,
       TRY_CAST(regexp_extract(entry ->> '$.price',
           '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)) AS product_price
FROM (SELECT * EXCLUDE (menu), unnest(menu) AS entry, generate_subscripts(menu, 1) AS entry_no
      FROM ${restaurant_rows})
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, product_key ORDER BY entry_no) = 1
