WITH kept AS (
    SELECT * FROM payments ANTI JOIN (FROM erasure_requests WHERE user_id <> '') USING (user_id)
)
SELECT 'user_risk' AS report_name, user_id, NULL::VARCHAR AS merchant_id,
    NULL::TIMESTAMP AS hour_start, currency, count(*) AS transaction_count,
    count(DISTINCT kept.merchant_id) AS counterparties, round(sum(amount), 2) AS volume
FROM kept GROUP BY user_id, currency
UNION ALL
SELECT 'merchant_risk', NULL, merchant_id, NULL, currency, count(*), count(DISTINCT user_id), sum(amount)
FROM kept WHERE isfinite(amount) GROUP BY merchant_id, currency
UNION ALL
SELECT 'hourly_volume', NULL, NULL, date_trunc('hour', event_time) AS hour, currency, count(*), NULL,
    sum(amount)
FROM {{timed kept}} WHERE isfinite(amount) GROUP BY hour, currency
