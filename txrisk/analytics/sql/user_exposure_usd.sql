SELECT user_id, count(*) AS transaction_count, count(*) - count(usd) AS unpriced_count,
    sum(usd) AS volume_usd, max(usd) AS largest_usd
FROM {{priced payments}}
GROUP BY user_id
