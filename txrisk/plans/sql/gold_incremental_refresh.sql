WITH batch AS {{cleansed bronze_payloads}},
everything AS (
    SELECT *, false AS is_new FROM payments
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{judged batch}} ANTI JOIN payments USING (transaction_id)
    WHERE broken_rules = 0
)
SELECT user_id,
    count(transaction_id) AS total_transactions,
    count(DISTINCT merchant_id) AS unique_merchants_visited,
    round(sum(amount), 2) AS total_volume_spent,
    currency,
    count(*) FILTER (is_new) AS new_transactions
FROM everything
GROUP BY ALL
