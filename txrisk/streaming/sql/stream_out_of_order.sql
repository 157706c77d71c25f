WITH records AS {{live broker_records}},
parsed AS {{parsed records}}
SELECT partition_id, record_offset, transaction_id, event_time,
    max(event_time) OVER (
        PARTITION BY partition_id, key ORDER BY record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_seen
FROM {{timed parsed}}
WHERE key IS NOT NULL AND event_time <= timezone('UTC', record_ts)
QUALIFY event_time < latest_seen
