WITH payable AS (
    SELECT *, amount < 1e30 AS is_bookable, TRY_CAST(amount AS DECIMAL(38, 2)) AS money
    FROM {{timed payments}}
    WHERE merchant_id IS NOT NULL AND isfinite(amount) AND amount > 0
), turns AS (
    SELECT transaction_id, is_fraud, timezone('UTC', reviewed_at) AS turned_at
    FROM (SELECT DISTINCT * FROM fraud_reviews WHERE is_fraud IS NOT NULL)
    QUALIFY is_fraud <> lag(is_fraud, 1, false) OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at, review_id)
), entries AS (
    SELECT merchant_id, currency, event_time::DATE AS ledger_date, money,
        if(is_bookable, 'payment', 'unbookable') AS kind
    FROM payable
    UNION ALL
    SELECT merchant_id, currency, greatest(event_time, turned_at)::DATE, money,
        if(is_fraud, 'chargeback', 'reversal')
    FROM payable JOIN turns USING (transaction_id) WHERE is_bookable
)
SELECT merchant_id, currency, ledger_date,
    count(*) FILTER (kind = 'payment') AS transaction_count,
    sum(if(kind = 'payment', money, 0))::DOUBLE AS takings,
    count(*) FILTER (kind = 'chargeback') AS chargeback_count,
    sum(if(kind = 'chargeback', money, 0))::DOUBLE AS charged_back,
    count(*) FILTER (kind = 'reversal') AS reversal_count,
    sum(if(kind = 'reversal', money, 0))::DOUBLE AS credited_back,
    count(*) FILTER (kind = 'unbookable') AS unbookable_count,
    sum(sum(CASE kind WHEN 'unbookable' THEN 0 WHEN 'chargeback' THEN -money ELSE money END))
        OVER (PARTITION BY merchant_id, currency ORDER BY ledger_date)::DOUBLE AS balance
FROM entries
GROUP BY merchant_id, currency, ledger_date
