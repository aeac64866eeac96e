-- All columns but the surrogate.
SELECT restaurant_key, restaurant_name, active_from, active_to
FROM ${restaurant_history_by_step}
QUALIFY step = max(step) OVER (PARTITION BY restaurant_key)
