-- Adds the verdict of the transaction's last decided review.
SELECT * FROM $source LEFT JOIN (
    SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, review_id) AS verdict
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY transaction_id
) USING (transaction_id)
