WITH events AS {{with_event_time payments}}
SELECT ring_id, ring_size, count(*) AS transaction_count,
    count(*) FILTER (verdict) AS fraud_count,
    count(DISTINCT user_id) FILTER (verdict) AS fraud_users,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {{with_verdict events}} JOIN {{rings payments}} USING (user_id)
WHERE ring_size >= 3
GROUP BY ring_id, ring_size
