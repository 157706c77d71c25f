SELECT date_trunc('hour', event_time) AS hour_start, user_id,
    count(transaction_id) AS total_transactions,
    count(DISTINCT merchant_id) AS unique_merchants_visited,
    round(sum(amount), 2) AS total_volume_spent,
    currency
FROM {{with_event_time payments}}
GROUP BY ALL
