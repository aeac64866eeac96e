SELECT *
FROM bonussystem_ranks
WHERE id >= 0 AND name IS NOT NULL AND bonus_percent IS NOT NULL AND min_payment_threshold IS NOT NULL
