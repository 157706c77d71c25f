WITH described AS (
    SELECT *,
        record_offset - lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset)
            AS step,
        count(key) OVER (PARTITION BY topic, partition_id, key) AS key_records
    FROM broker_records
)
SELECT topic, partition_id, count(*) AS records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    count(*) FILTER (step > 1) AS offset_gaps,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
    max(key_records) / count(*) AS top_key_share
FROM described
GROUP BY topic, partition_id
