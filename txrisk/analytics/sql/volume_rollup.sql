SELECT ['currency_day_merchant', 'currency_day', 'currency_merchant', 'currency']
        [grouping(event_date, merchant_id) + 1] AS grain,
    currency, event_date, merchant_id,
    count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users, sum(amount) AS volume
FROM (SELECT *, event_time::DATE AS event_date FROM {{with_event_time payments}})
WHERE isfinite(amount)
GROUP BY currency, CUBE (event_date, merchant_id)
