WITH small AS (
    SELECT transaction_id, user_id, event_time, floor(usd * 100 + 0.5)::BIGINT AS cents
    FROM {{priced payments}} WHERE amount > 0 AND usd < 1000
), totals AS (
    SELECT p.user_id, p.event_time, sum(earlier.cents) AS cents_24h
    FROM small p JOIN small earlier
        ON earlier.user_id = p.user_id AND earlier.event_time <= p.event_time
        AND earlier.event_time > p.event_time - INTERVAL 24 HOUR
    GROUP BY p.transaction_id, p.user_id, p.event_time
)
SELECT user_id, event_time::DATE AS event_date, min(event_time) AS first_alert_at,
    count(*) AS alerting_payments, max(cents_24h) / 100 AS peak_usd_24h
FROM totals WHERE cents_24h >= 100000
GROUP BY user_id, event_date
