WITH batch AS (SELECT * FROM {{cleansed bronze_payloads}} WHERE transaction_id IS NOT NULL),
restated AS (
    SELECT * FROM batch UNION ALL SELECT * FROM payments ANTI JOIN batch USING (transaction_id)
)
SELECT date_trunc('hour', event_time) AS hour_start, currency,
    count(*) AS transaction_count, sum(amount) AS volume
FROM {{timed restated}}
WHERE isfinite(amount)
GROUP BY ALL
