WITH texts AS (
    SELECT * FROM (SELECT * EXCLUDE (amount), true AS is_row FROM gateway_events)
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (transaction_id, user_id, currency, merchant_id, timestamp, ip_address))
), fields AS (
    SELECT unnest(['transaction_id', 'user_id', 'currency', 'merchant_id', 'timestamp', 'ip_address'])
        AS field_name
)
SELECT field_name,
    count(is_row) AS total_rows,
    count(is_row) - count(text) AS null_rows,
    count(*) FILTER (regexp_full_match(text, ' *')) AS blank_rows,
    0::BIGINT AS non_finite_rows,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length
FROM fields LEFT JOIN texts USING (field_name)
GROUP BY field_name
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount), 0, count(*) FILTER (NOT isfinite(amount)),
    count(DISTINCT amount), NULL
FROM gateway_events
