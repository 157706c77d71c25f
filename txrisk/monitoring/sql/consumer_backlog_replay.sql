WITH positions AS (
    SELECT consumer_group, topic, partition_id,
        last(committed_offset ORDER BY committed_at, committed_offset) AS resume_offset
    FROM consumer_commits GROUP BY ALL
)
SELECT p.*, count(record_offset) AS replayed_records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS replayed_bytes,
    coalesce(max(record_offset) + 1, resume_offset) AS next_offset
FROM positions p
LEFT JOIN broker_records r
    ON r.topic = p.topic AND r.partition_id = p.partition_id AND record_offset >= resume_offset
GROUP BY consumer_group, p.topic, p.partition_id, resume_offset
