-- Adds copy_number, which is 1 for the copy of an id that cleansing looks at, and is_valid.
SELECT *,
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY timestamp NULLS LAST, user_id NULLS LAST, merchant_id NULLS LAST,
                 amount NULLS LAST, currency NULLS LAST, ip_address NULLS LAST
    ) AS copy_number,
    coalesce(amount > 0, false) AND currency IS NOT NULL AS is_valid
FROM $source
