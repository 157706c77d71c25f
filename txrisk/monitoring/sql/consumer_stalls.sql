WITH runs AS (
    -- The difference of the two numbers stays the same while a reader stays at one position.
    SELECT *,
        row_number() OVER (PARTITION BY consumer_group, topic, partition_id
                           ORDER BY committed_at, committed_offset)
        - row_number() OVER (PARTITION BY consumer_group, topic, partition_id, committed_offset
                             ORDER BY committed_at) AS run
    FROM (SELECT DISTINCT * FROM consumer_commits)
), behind AS (
    SELECT consumer_group, c.topic, c.partition_id, committed_offset, run,
        timezone('UTC', c.committed_at) AS committed_at,
        max(record_offset) + 1 - committed_offset AS lag_offsets
    FROM runs c JOIN broker_records r
        ON r.topic = c.topic AND r.partition_id = c.partition_id AND r.record_ts <= c.committed_at
    GROUP BY consumer_group, c.topic, c.partition_id, committed_offset, run, c.committed_at
)
SELECT consumer_group, topic, partition_id, committed_offset,
    min(committed_at) AS stalled_from, max(committed_at) AS stalled_until,
    count(*) AS commits, max(lag_offsets) AS peak_lag_offsets
FROM behind WHERE lag_offsets > 0
GROUP BY consumer_group, topic, partition_id, committed_offset, run
HAVING stalled_until - stalled_from >= INTERVAL 1 HOUR
