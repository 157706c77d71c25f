SELECT merchant_id, count(*) AS transaction_count, count(verdict) AS reviewed_count,
    count(*) FILTER (verdict) AS fraud_count,
    count(DISTINCT user_id) FILTER (verdict) AS fraud_users,
    fraud_count / transaction_count AS fraud_rate
FROM {{with_verdict payments}}
GROUP BY merchant_id
