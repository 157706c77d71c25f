WITH history AS (
    SELECT * REPLACE (timezone('UTC', reviewed_at) AS reviewed_at),
        is_fraud <> lag(is_fraud) OVER (
            PARTITION BY transaction_id ORDER BY reviewed_at, review_id) AS overturns
    FROM (SELECT DISTINCT * FROM fraud_reviews WHERE is_fraud IS NOT NULL)
)
SELECT transaction_id, count(*) AS decided_reviews, count(*) FILTER (overturns) AS reversals,
    first(is_fraud ORDER BY reviewed_at, review_id) AS first_verdict,
    last(is_fraud ORDER BY reviewed_at, review_id) AS verdict,
    min(reviewed_at) AS first_reviewed_at,
    max(reviewed_at) FILTER (overturns) AS settled_at
FROM history
GROUP BY transaction_id HAVING reversals > 0
