-- A restaurant's whole name history as it stands after each of its rows.
WITH RECURSIVE feed AS MATERIALIZED (
    SELECT restaurant_key, step, update_ts, restaurant_name FROM ${restaurant_rows}
), history AS (
    SELECT restaurant_key, min(step) AS step, arg_min(restaurant_name, step) AS restaurant_name,
           TIMESTAMP '2022-01-01' AS active_from, TIMESTAMP '2100-01-01' AS active_to
    FROM feed
    WHERE restaurant_name IS NOT NULL
    GROUP BY restaurant_key
    UNION ALL
    SELECT f.restaurant_key, f.step, unnest(CASE
        WHEN f.restaurant_name <> h.restaurant_name AND f.update_ts = h.active_from
        THEN [{name: f.restaurant_name, starts: h.active_from, ends: h.active_to}]
        WHEN f.restaurant_name <> h.restaurant_name
             AND h.active_from < f.update_ts AND f.update_ts < h.active_to
        THEN [{name: h.restaurant_name, starts: h.active_from,
               ends: f.update_ts - INTERVAL 1 MILLISECOND},
              {name: f.restaurant_name, starts: f.update_ts, ends: h.active_to}]
        ELSE [{name: h.restaurant_name, starts: h.active_from, ends: h.active_to}]
        END, recursive := true)
    FROM history h JOIN feed f ON f.restaurant_key = h.restaurant_key AND f.step = h.step + 1
)
SELECT * FROM history
