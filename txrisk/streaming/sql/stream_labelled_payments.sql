SELECT payments.*, is_fraud AS verdict, reviewed_at
FROM payments JOIN {{final_reviews fraud_reviews}} USING (transaction_id)
