WITH events AS {{timed payments}},
uses AS (
    SELECT transaction_id, event_time, verdict,
        unnest(['user_id', 'merchant_id', 'ip_address']) AS field_name,
        unnest([user_id, merchant_id, ip_address]) AS field_value
    FROM {{with_verdict events}}
),
reports AS (
    SELECT transaction_id, timezone('UTC', min(reviewed_at)) AS reported_at
    FROM fraud_reviews WHERE is_fraud GROUP BY transaction_id
),
lists AS (
    SELECT field_name, field_value, greatest(event_time, reported_at) AS listed_at,
        row_number() OVER (PARTITION BY field_name, field_value ORDER BY listed_at) AS strikes
    FROM uses JOIN reports USING (transaction_id)
    WHERE field_value <> ''
    QUALIFY strikes <= 3
)
SELECT lists.field_name, strikes::INTEGER AS strikes,
    count(DISTINCT lists.field_value) AS listed_values,
    count(event_time) AS blocked_payments,
    count(*) FILTER (verdict) AS blocked_frauds,
    count(*) FILTER (NOT verdict) AS blocked_genuine,
    blocked_frauds / nullif(count(verdict), 0) AS block_precision
FROM lists LEFT JOIN uses
    ON uses.field_name = lists.field_name AND uses.field_value = lists.field_value
    AND event_time > listed_at
GROUP BY lists.field_name, strikes
