SELECT transaction_id, user_id,
    row_number() OVER history AS payment_number,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER history)) / 1e6 AS idle_seconds,
    merchant_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY user_id, merchant_id ORDER BY event_time, transaction_id) AS new_merchant,
    ip_address IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY user_id, ip_address ORDER BY event_time, transaction_id) AS new_address,
    coalesce(lag(currency) OVER history <> currency, false) AS currency_changed
FROM {{timed payments}}
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, transaction_id)
