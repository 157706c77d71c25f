WITH uses AS (
    SELECT * FROM {{timed payments}} WHERE ip_address <> '' AND user_id IS NOT NULL
), counted AS (
    SELECT own.ip_address, own.event_time, count(DISTINCT other.user_id) AS users
    FROM uses own JOIN uses other ON other.ip_address = own.ip_address
        AND other.event_time > own.event_time - INTERVAL 10 MINUTE
        AND other.event_time <= own.event_time
    GROUP BY own.transaction_id, own.ip_address, own.event_time
)
SELECT ip_address, time_bucket(INTERVAL 10 MINUTE, event_time) AS period_start,
    min(event_time) AS first_alert_at, count(*) AS alerting_payments, max(users) AS peak_users
FROM counted WHERE users >= 5
GROUP BY ip_address, period_start
