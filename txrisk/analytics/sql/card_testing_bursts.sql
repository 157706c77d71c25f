WITH marked AS (
    SELECT *, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY ip_address ORDER BY event_time)
            + INTERVAL 120 SECOND, true) AS opens
    FROM {{timed payments}} WHERE ip_address <> ''
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip_address ORDER BY event_time) AS burst FROM marked
)
SELECT ip_address, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT merchant_id) AS unique_merchants
FROM numbered
GROUP BY ip_address, burst
HAVING unique_users >= 5
