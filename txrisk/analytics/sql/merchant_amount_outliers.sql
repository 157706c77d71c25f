WITH centred AS (
    SELECT transaction_id, merchant_id, currency, amount, median(amount) OVER book AS median_amount
    FROM payments WHERE merchant_id IS NOT NULL AND isfinite(amount)
    WINDOW book AS (PARTITION BY merchant_id, currency)
    QUALIFY count(*) OVER book >= 10
), spread AS (
    SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY merchant_id, currency)
        AS median_deviation
    FROM centred
)
SELECT *, 0.6745 * (amount - median_amount) / median_deviation AS robust_score
FROM spread
WHERE median_deviation > 0 AND abs(robust_score) > 3.5
