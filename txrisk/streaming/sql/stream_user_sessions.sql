WITH marked AS (
    SELECT *, coalesce(
        event_time > lag(event_time) OVER (PARTITION BY user_id, currency ORDER BY event_time)
            + INTERVAL 30 MINUTE, true) AS opens
    FROM {{timed payments}} WHERE user_id IS NOT NULL AND isfinite(amount)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, currency ORDER BY event_time) AS session
    FROM marked
)
SELECT user_id, currency, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS transaction_count, sum(amount) AS volume
FROM numbered
GROUP BY user_id, currency, session
