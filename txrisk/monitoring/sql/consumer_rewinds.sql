WITH steps AS (
    SELECT *, lag(committed_offset) OVER (
        PARTITION BY consumer_group, topic, partition_id ORDER BY committed_at, committed_offset
    ) AS previous_offset
    FROM (SELECT DISTINCT * FROM consumer_commits)
), counted AS (
    SELECT *, committed_offset < previous_offset AS is_rewind, (
        SELECT count(*) FROM broker_records r
        WHERE r.topic = s.topic AND r.partition_id = s.partition_id
          AND record_offset >= committed_offset AND record_offset < previous_offset
    ) AS reread
    FROM steps s
)
SELECT consumer_group, topic, partition_id, count(*) AS commits,
    count(*) FILTER (is_rewind) AS rewinds,
    sum(reread)::BIGINT AS reread_records,
    timezone('UTC', max(committed_at) FILTER (is_rewind)) AS last_rewind_at
FROM counted
GROUP BY consumer_group, topic, partition_id
