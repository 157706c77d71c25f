WITH parsed AS {{parsed bronze_payloads}}
SELECT transaction_id,
    count(*) AS copies,
    count(DISTINCT (user_id, amount, currency, merchant_id, timestamp, ip_address)) AS versions,
    count(*) FILTER (is_valid) AS valid_copies,
    bool_or(is_valid) AND NOT bool_or(is_valid AND copy_number = 1) AS lost
FROM {{numbered_copies parsed}}
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
