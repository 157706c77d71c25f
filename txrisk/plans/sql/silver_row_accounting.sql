WITH parsed AS {{parsed bronze_payloads}}
SELECT count(*) AS loaded_rows,
    count(*) FILTER (transaction_id IS NULL) AS null_id_rows,
    count(*) FILTER (copy_number > 1) AS duplicate_rows,
    count(*) FILTER (copy_number = 1 AND (amount IS NULL OR amount <= 0)) AS bad_amount_rows,
    count(*) FILTER (copy_number = 1 AND amount > 0 AND currency IS NULL) AS missing_currency_rows,
    count(*) FILTER (copy_number = 1 AND is_valid) AS retained_rows
FROM {{numbered_copies parsed}}
