SELECT consumer_group, c.topic, c.partition_id, committed_offset,
    timezone('UTC', c.committed_at) AS committed_at,
    max(record_offset) + 1 AS end_offset,
    greatest(coalesce(end_offset - committed_offset, 0), 0) AS lag_offsets,
    coalesce(epoch_us(c.committed_at)
        - epoch_us(min(record_ts) FILTER (record_offset >= committed_offset)), 0) / 1e6 AS lag_seconds
FROM consumer_commits c
LEFT JOIN broker_records r
    ON r.topic = c.topic AND r.partition_id = c.partition_id AND r.record_ts <= c.committed_at
GROUP BY consumer_group, c.topic, c.partition_id, committed_offset, c.committed_at
