WITH uncontradicted AS (
    SELECT transaction_id, is_fraud, timezone('UTC', min(reviewed_at)) AS reviewed_at
    FROM fraud_reviews own
    WHERE is_fraud IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM fraud_reviews later
        WHERE later.transaction_id = own.transaction_id AND later.is_fraud <> own.is_fraud
          AND (later.reviewed_at, later.review_id) > (own.reviewed_at, own.review_id))
    GROUP BY transaction_id, is_fraud
), reviewed AS (
    SELECT event_time, is_fraud, reviewed_at - event_time AS delay
    FROM {{timed payments}} LEFT JOIN uncontradicted USING (transaction_id)
)
SELECT date_trunc('week', event_time)::DATE AS week_start,
    count(*) AS transaction_count,
    count(is_fraud) AS reviewed_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (is_fraud AND delay <= INTERVAL 1 DAY) AS frauds_within_1d,
    count(*) FILTER (is_fraud AND delay <= INTERVAL 7 DAY) AS frauds_within_7d,
    count(*) FILTER (is_fraud AND delay <= INTERVAL 14 DAY) AS frauds_within_14d
FROM reviewed
GROUP BY week_start
