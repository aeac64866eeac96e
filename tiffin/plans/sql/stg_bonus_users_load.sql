SELECT DISTINCT * FROM bonussystem_users WHERE id >= 0 AND order_user_id IS NOT NULL
