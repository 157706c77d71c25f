SELECT merchant_id, currency, count(*) AS transaction_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT ip_address) AS unique_addresses,
    sum(amount) AS volume, max(amount) AS max_amount, median(amount) AS median_amount,
    max(user_payments) / count(*) AS top_user_share
FROM (
    SELECT *, count(user_id) OVER (PARTITION BY merchant_id, currency, user_id) AS user_payments
    FROM payments WHERE isfinite(amount)
)
GROUP BY merchant_id, currency
