-- Each row once for every gate rule that it breaks.
SELECT 'known_currency' AS rule_name, * FROM $source
WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'NPR', 'JPY')
UNION ALL
SELECT 'id_present', * FROM $source WHERE transaction_id IS NULL
UNION ALL
SELECT 'positive_amount', * FROM $source WHERE amount <= 0
