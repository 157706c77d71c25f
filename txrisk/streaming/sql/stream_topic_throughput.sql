WITH placed AS (
    SELECT topic, value, time_bucket(INTERVAL 15 SECOND, timezone('UTC', record_ts))
        + to_seconds(unnest([15, 30, 45, 60])) AS window_end
    FROM broker_records
)
SELECT topic, window_end, count(*) / 60 AS records_per_second,
    coalesce(sum(octet_length(value)), 0) / 60 AS bytes_per_second
FROM placed
GROUP BY topic, window_end
