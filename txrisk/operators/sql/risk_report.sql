-- One row per user and currency.
SELECT user_id,
    count(transaction_id) AS total_transactions,
    count(DISTINCT merchant_id) AS unique_merchants_visited,
    round(sum(amount), 2) AS total_volume_spent,
    currency
FROM $source
GROUP BY user_id, currency
