WITH records AS {{decoded broker_records}},
parsed AS (
    SELECT *, date_trunc('hour', timezone('UTC', record_ts)) AS hour_start FROM {{parsed records}}
), marked AS (
    SELECT *, amount > 0 AND currency IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY topic, hour_start, transaction_id
        ORDER BY timestamp NULLS LAST, user_id NULLS LAST, merchant_id NULLS LAST,
                 amount NULLS LAST, currency NULLS LAST, ip_address NULLS LAST
    ) AS is_staged
    FROM {{judged parsed}}
)
SELECT topic, hour_start,
    count(*) AS records,
    count(*) FILTER (is_staged) AS staged_rows,
    coalesce(sum(broken_rules) FILTER (is_staged), 0)::BIGINT AS violations,
    if(violations = 0, staged_rows, 0) AS published_rows
FROM marked
GROUP BY topic, hour_start
