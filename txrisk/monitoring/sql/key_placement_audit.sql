WITH stays AS (
    SELECT topic, key, partition_id, count(*) AS held,
        min(record_ts) AS first_ts, max(record_ts) AS last_ts
    FROM broker_records WHERE key IS NOT NULL GROUP BY topic, key, partition_id
), compared AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stays other
        WHERE other.topic = own.topic AND other.key = own.key
          AND other.partition_id <> own.partition_id
          AND other.first_ts <= own.last_ts AND own.first_ts <= other.last_ts
    ) AS meets_another
    FROM stays own
)
SELECT topic, key, count(*) AS partitions, sum(held)::BIGINT AS records,
    first(partition_id ORDER BY held DESC, partition_id) AS home_partition,
    (sum(held) - max(held))::BIGINT AS stray_records,
    bool_or(meets_another) AS concurrent
FROM compared
GROUP BY topic, key
HAVING count(*) > 1
