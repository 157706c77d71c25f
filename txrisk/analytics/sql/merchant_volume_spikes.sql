WITH days AS (
    SELECT merchant_id, event_time::DATE AS event_date, count(*) AS transaction_count
    FROM {{timed payments}} WHERE merchant_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.transaction_count), 0) FROM days earlier
        WHERE earlier.merchant_id = days.merchant_id
          AND days.event_date - earlier.event_date BETWEEN 1 AND 7
    )::BIGINT AS previous_week_count
    FROM days
)
SELECT *, 7 * transaction_count / nullif(previous_week_count, 0) AS spike_ratio
FROM compared
WHERE transaction_count >= 10 AND 7 * transaction_count > 3 * previous_week_count
