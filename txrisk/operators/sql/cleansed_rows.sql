-- Typed rows after cleansing.
SELECT transaction_id, user_id, amount, currency, merchant_id, timestamp, ip_address
FROM {{numbered_copies $source}}
WHERE copy_number = 1 AND is_valid
