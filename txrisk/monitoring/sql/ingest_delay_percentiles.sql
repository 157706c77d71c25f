WITH records AS {{decoded broker_records}},
parsed AS {{parsed records}},
delays AS (SELECT *, (epoch_us(record_ts) - epoch_us(event_time)) / 1e6 AS delay FROM {{timed parsed}})
SELECT topic, date_trunc('hour', timezone('UTC', record_ts)) AS hour_start, count(*) AS records,
    quantile_cont(delay, 0.5) AS p50_seconds,
    quantile_cont(delay, 0.95) AS p95_seconds,
    quantile_cont(delay, 0.99) AS p99_seconds,
    count(*) FILTER (delay > 3600) AS late_records,
    count(*) FILTER (delay < 0) AS early_records
FROM delays
GROUP BY topic, hour_start
