WITH steps AS (
    SELECT *, ip_address IS DISTINCT FROM lag(ip_address) OVER (
        PARTITION BY user_id ORDER BY event_time, transaction_id) AS has_moved
    FROM {{timed payments}} WHERE user_id IS NOT NULL AND ip_address <> ''
),
versions AS (
    SELECT *, count(*) FILTER (has_moved) OVER (
        PARTITION BY user_id ORDER BY event_time, transaction_id) AS version
    FROM steps
)
SELECT user_id, version, ip_address, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_until,
    count(*) AS transaction_count
FROM versions
GROUP BY user_id, version, ip_address
