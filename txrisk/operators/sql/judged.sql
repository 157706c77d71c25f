-- Adds 1 or 0 for each gate rule, and their sum.
SELECT *,
    coalesce(amount <= 0, false)::INT AS bad_amount,
    coalesce(currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY'), false)::INT AS bad_currency,
    (transaction_id IS NULL)::INT AS bad_id,
    bad_amount + bad_currency + bad_id AS broken_rules
FROM $source
