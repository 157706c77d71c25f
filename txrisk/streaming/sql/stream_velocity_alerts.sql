SELECT user_id, window_start,
    count(*) AS transaction_count, count(DISTINCT merchant_id) AS unique_merchants
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{timed payments}} WHERE user_id IS NOT NULL
)
GROUP BY user_id, window_start
HAVING count(*) >= 5
