SELECT user_id AS message_key, *
FROM gateway_events
WHERE COLUMNS(*) IS NOT NULL AND isfinite(amount) AND amount > 0
