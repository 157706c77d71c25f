SELECT transaction_id, user_id, currency, amount,
    count(*) OVER history AS history_count,
    avg(amount) OVER history AS history_mean,
    (amount - history_mean) / nullif(stddev_samp(amount) OVER history, 0) AS z_score
FROM {{timed payments}}
WHERE user_id IS NOT NULL AND isfinite(amount)
WINDOW history AS (
    PARTITION BY user_id, currency ORDER BY epoch_us(event_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 5 AND min(amount) OVER history < max(amount) OVER history AND z_score > 3
