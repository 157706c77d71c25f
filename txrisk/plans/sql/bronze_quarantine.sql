WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY timestamp NULLS LAST, user_id NULLS LAST, merchant_id NULLS LAST, amount NULLS LAST,
                 currency NULLS LAST, ip_address NULLS LAST, json_payload NULLS LAST
    ) AS copy_number
    FROM {{parsed bronze_payloads}}
)
SELECT json_payload, transaction_id, CASE
    WHEN amount IS NULL
         AND coalesce(transaction_id, user_id, currency, merchant_id, timestamp, ip_address) IS NULL
        THEN 'no_fields'
    WHEN copy_number > 1 AND transaction_id IS NULL THEN 'no_id'
    WHEN copy_number > 1 THEN 'duplicate'
    WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
    WHEN currency IS NULL THEN 'no_currency' END AS reason
FROM numbered
WHERE reason IS NOT NULL
