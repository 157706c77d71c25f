WITH records AS {{live broker_records}},
parsed AS {{parsed records}},
on_time AS (
    SELECT DISTINCT transaction_id, event_time, currency, amount
    FROM {{timed parsed}}
    WHERE transaction_id IS NOT NULL AND currency IS NOT NULL AND isfinite(amount) AND amount > 0
      AND event_time BETWEEN timezone('UTC', record_ts) - INTERVAL 1 HOUR
                         AND timezone('UTC', record_ts) + INTERVAL 5 MINUTE
)
SELECT date_trunc('hour', event_time) AS hour_start, currency,
    count(*) AS transaction_count, sum(amount) AS volume
FROM on_time
GROUP BY ALL
