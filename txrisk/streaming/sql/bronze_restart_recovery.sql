SELECT partition_id, record_offset, timezone('UTC', record_ts) AS record_ts,
    octet_length(value) AS payload_bytes,
    if(records.record_ts < TIMESTAMPTZ '2026-03-08 00:00:00+00', 1, 2) AS run_number
FROM broker_records records
WHERE topic = 'live_transactions'
