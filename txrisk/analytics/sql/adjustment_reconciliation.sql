WITH priced AS (
    SELECT DISTINCT adjustment_id, transaction_id, kind, timezone('UTC', booked_at) AS booked_at,
        CASE WHEN amount > 0 AND amount < 1e12
              AND kind IN ('refund', 'chargeback', 'chargeback_reversal')
             THEN (amount::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT END AS cents
    FROM payment_adjustments
), totals AS (
    SELECT *,
        sum(if(kind = 'refund', cents, 0)) OVER so_far AS refunded,
        sum(if(kind = 'chargeback', cents, 0)) OVER so_far AS charged_back,
        sum(if(kind = 'chargeback_reversal', cents, 0)) OVER so_far AS reversed
    FROM priced
    WINDOW so_far AS (PARTITION BY transaction_id ORDER BY booked_at, adjustment_id)
)
SELECT adjustment_id, totals.transaction_id, merchant_id,
    if(cents IS NULL, NULL, refunded + charged_back - reversed)::BIGINT AS returned_cents,
    CASE WHEN cents IS NULL THEN 'invalid'
         WHEN paid.transaction_id IS NULL THEN 'no_payment'
         WHEN booked_at < event_time THEN 'before_payment'
         WHEN kind = 'chargeback_reversal' AND reversed > charged_back THEN 'excess_reversal'
         WHEN kind <> 'chargeback_reversal'
          AND returned_cents > TRY_CAST(amount::VARCHAR AS DECIMAL(30, 2)) * 100 THEN 'over_returned'
         ELSE 'matched' END AS status
FROM totals LEFT JOIN {{with_event_time payments}} paid ON paid.transaction_id = totals.transaction_id
