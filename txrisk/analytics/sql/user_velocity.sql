WITH used AS (SELECT * FROM {{timed payments}} WHERE isfinite(amount))
SELECT p.transaction_id, p.user_id, p.event_time,
    count(*) FILTER (earlier.event_time > p.event_time - INTERVAL 1 HOUR) AS count_1h,
    count(*) AS count_24h,
    count(DISTINCT earlier.merchant_id) AS merchants_24h,
    sum(earlier.amount) FILTER (earlier.currency = p.currency) AS volume_24h
FROM used p JOIN used earlier
    ON earlier.user_id = p.user_id
    AND earlier.event_time > p.event_time - INTERVAL 24 HOUR AND earlier.event_time <= p.event_time
GROUP BY p.transaction_id, p.user_id, p.event_time
