WITH records AS {{decoded broker_records}},
parsed AS {{parsed records}}
SELECT topic, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', record_ts)) AS window_start,
    count(*) AS records,
    count(*) FILTER (
        amount IS NULL
        AND coalesce(transaction_id, user_id, currency, merchant_id, timestamp, ip_address) IS NULL
    ) AS empty_records,
    sum(bad_amount)::BIGINT AS failed_amounts,
    sum(bad_currency)::BIGINT AS failed_currencies,
    sum(bad_id)::BIGINT AS failed_ids,
    sum(broken_rules) = 0 AS passed
FROM {{judged parsed}}
GROUP BY topic, window_start
