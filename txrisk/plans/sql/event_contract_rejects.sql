SELECT *, concat_ws(',',
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'amount' END,
    CASE WHEN currency IS NULL THEN 'currency' END,
    CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
    CASE WHEN timestamp IS NULL THEN 'timestamp' END,
    CASE WHEN ip_address IS NULL THEN 'ip_address' END) AS faulty_fields
FROM gateway_events
WHERE faulty_fields <> ''
