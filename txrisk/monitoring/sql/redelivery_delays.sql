WITH records AS {{decoded broker_records}},
repeated AS (
    SELECT topic, count(*) AS copies,
        (epoch_us(max(record_ts)) - epoch_us(min(record_ts))) / 1e6 AS span
    FROM {{parsed records}} WHERE transaction_id IS NOT NULL
    GROUP BY topic, transaction_id HAVING copies > 1
), counted AS (
    SELECT topic, list_min(list_filter(
            [1, 60, 600, 3600, 21600, 86400, 604800], lambda seconds: span <= seconds
        ))::BIGINT AS horizon_seconds,
        count(*) AS repeated_ids, sum(copies - 1)::BIGINT AS extra_copies
    FROM repeated GROUP BY 1, 2
)
SELECT *,
    sum(repeated_ids) OVER (PARTITION BY topic ORDER BY horizon_seconds NULLS LAST)
        / sum(repeated_ids) OVER (PARTITION BY topic) AS covered_share
FROM counted
