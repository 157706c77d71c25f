WITH charges AS (SELECT * FROM {{timed payments}} WHERE isfinite(amount))
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id,
    user_id, merchant_id, currency, amount,
    (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS gap_seconds
FROM charges a JOIN charges b USING (user_id, merchant_id, currency, amount)
WHERE (a.event_time, a.transaction_id) < (b.event_time, b.transaction_id)
  AND b.event_time <= a.event_time + INTERVAL 60 SECOND
