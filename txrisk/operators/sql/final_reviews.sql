-- Each transaction's last decided review, with its time in UTC.
SELECT transaction_id, is_fraud, timezone('UTC', reviewed_at) AS reviewed_at
FROM $source WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
