WITH accounts AS (
    SELECT a.id AS account_id, a.order_user_id AS user_key,
           coalesce(sum(o.items_sum), 0)::DECIMAL(28, 2) AS spent_sum
    FROM ${stg_bonus_users_load} a
    LEFT JOIN ${latest_orders} o ON o.user_key = a.order_user_id AND o.order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT a.*, r.id AS rank_id, r.name AS rank_name, r.bonus_percent
FROM accounts a LEFT JOIN ${stg_bonus_ranks_load} r ON r.min_payment_threshold <= a.spent_sum
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY r.min_payment_threshold DESC, r.id DESC) = 1
